"""Text corpus preparation for LLM training: filtering, deduplication and formatting.

The rest of the library does not depend on this package.
"""
