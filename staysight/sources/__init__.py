"""Reading the source tables and writing report datasets."""

from staysight.sources.tables import Tables, load_tables, read_table, source_table_report

__all__ = ["Tables", "load_tables", "read_table", "source_table_report"]
