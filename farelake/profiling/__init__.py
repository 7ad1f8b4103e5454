"""Data profiling for tables of any size: shapes, previews, distinct values and statistics."""
