"""Column expressions shared by the jobs: ids, calendar parts, exact rounding, statistics."""
