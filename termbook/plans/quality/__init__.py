"""Data quality checks for orders and the manually maintained reference data that a run depends on."""
