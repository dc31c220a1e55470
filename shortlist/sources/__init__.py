"""Readers and writers for input tables, CSV files, incoming feeds and mutable tables."""
