"""Inputs: the catalogue of parquet tables (feeds, deliveries, audit log, run
records) and readers for delivered CSV / ZIP files."""
