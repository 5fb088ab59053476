"""Reading and writing the shop's tables: typed scans, JDBC ingest, catalog
publishing and index-ordered layouts."""

from stockroom.sources.tables import Tables, load_entities, read_table, tables_from

__all__ = ["Tables", "load_entities", "read_table", "tables_from"]
