"""Readers for the input tables, raw files, delivered CSV lines and JSON crawls."""
