"""Graph analysis of studios, series and tags."""
