"""Workflows that chain jobs on one warehouse: reference load and run, run and bridge update, and order cleaning."""
