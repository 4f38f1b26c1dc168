"""Batch pipeline: ingestion of exports into the lake, the monthly report, the warehouse load and the end-to-end run."""
