"""Amazon, eBay and Google advertising: performance at each level and change history."""
