"""Readers and writers: landed files, manifests and Parquet tables."""
