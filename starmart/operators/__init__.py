"""Reusable DataFrame operators: de-duplication, order totals, line numbering, graphs, sketches, sampling."""
