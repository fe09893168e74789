"""Source data profiling and join key overlap between sources."""
