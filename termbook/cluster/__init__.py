"""Cluster utilities: session setup, shared storage, size estimation and concurrent actions."""
