"""Declared table schemas, extract readers, core-table writers and demo data generators."""
