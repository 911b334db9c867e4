"""Readers and writers: Parquet tables, dated snapshots, CSV, JSON and GeoJSON."""
