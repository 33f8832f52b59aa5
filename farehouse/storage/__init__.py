"""Storage for job output: shared scratch space and published Parquet tables."""
