"""Detection and resolution of unmatched and ambiguous titles in record linkage."""
