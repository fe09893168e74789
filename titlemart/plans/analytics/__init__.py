"""Analyses of viewing, reviews and the catalogue."""
