"""Readers for the input tables and for export archives."""

from vitalflow.sources.tables import read_table

__all__ = ["read_table"]
