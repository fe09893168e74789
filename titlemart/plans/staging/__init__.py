"""Ingestion of delivered files into staging tables."""
