"""Integrate game store, viewing chart and review site data on Spark, linking records by title."""

__version__ = "0.2.0"
