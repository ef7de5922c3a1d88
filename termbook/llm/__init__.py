"""Training corpus preparation: filtering, deduplication, scanning, mixing, tokenization and vector search.

Nothing else in termbook imports this package, so it can be left out of an installation.
"""
