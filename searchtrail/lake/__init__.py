"""Data lake maintenance: migration to Parquet, reconciliation, backfill, purging and compaction."""
