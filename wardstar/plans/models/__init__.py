"""Statistical models: adjusted comparisons, peer group clustering and missing value imputation."""
