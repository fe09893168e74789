"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state from a state store.
State is instead kept in the stored tables, which each micro-batch updates with only its own data.
Each job processes all available input and returns. When called again with the same
``output_dir``, it resumes from its checkpoint there.
"""
