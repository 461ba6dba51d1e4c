"""Reading and writing: CSV snapshots, Avro archives, raw-table exports, catalog tables and views."""
