"""The nested document model: one document per game, with its timeline and reviews embedded."""
