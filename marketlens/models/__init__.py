"""Models that impute missing values. Predictions are advisory and are not used in any report."""
