"""Readers and writers for Parquet tables, OSM PBF extracts and graph CSV files."""
