"""Reading and writing: the star schema, raw CSV extracts, published tables."""

from starmetrics.sources.tables import StarTables, read_table

__all__ = ["StarTables", "read_table"]
