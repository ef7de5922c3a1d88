"""Deduplication of near-duplicate documents and of passages that already occur in earlier documents."""
