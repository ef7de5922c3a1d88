"""Load customers, prices and curves from CSV files into tables."""
