"""Document filtering by language and line quality."""
