"""Revenue, postage, channel fees and profit."""
