"""Schemas, readers and writers: Parquet and CSV folders, connectors, versioned tables and JDBC."""
