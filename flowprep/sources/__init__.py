"""Readers and writers for capture folders, Parquet tables, CSV datasets and model artifacts."""
