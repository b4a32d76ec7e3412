"""Readers and cleaners for the tables the jobs consume."""

from gavel.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
