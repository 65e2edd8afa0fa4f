"""Statistical models that impute values still missing after cleaning and adjust for like-for-like comparisons."""
