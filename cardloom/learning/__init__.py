"""Count-based models for imputing missing data. Each prediction excludes its own label to avoid leakage."""
