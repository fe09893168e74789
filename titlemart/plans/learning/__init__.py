"""Models trained with Spark MLlib and evaluated on holdout data."""
