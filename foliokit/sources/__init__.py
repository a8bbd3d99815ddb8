"""Readers for the input tables: vendor bars, statements and reference data."""
