"""Text corpus preparation for language model training: filtering, deduplication and tokenisation.

The rest of the library does not depend on this subpackage.
"""
