"""Readers and writers for input tables, stored tables, CSV files and databases."""
