"""Readers and writers: declared-schema scans, CSV intake, versioned tables."""

from dxflow.sources.tables import read_table, SCHEMAS

__all__ = ["read_table", "SCHEMAS"]
