"""Shared utilities for corpus operators: array helpers, DataFrame helpers and file distribution to executors."""
