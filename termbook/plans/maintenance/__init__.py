"""Table maintenance: merges, deduplication and publishing."""
