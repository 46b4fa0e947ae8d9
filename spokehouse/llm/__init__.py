"""Text preprocessing for LLM training: filtering, deduplication, tokenisation, packing and storage.

Nothing else in the library depends on this package. See its ``README.md`` for the list of operators.
"""
