"""Readers and writers for source tables, CSV, databases, published reports and stored tables."""
