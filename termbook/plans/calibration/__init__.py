"""Inspect the order run's probability curves and fit them to the order history."""
