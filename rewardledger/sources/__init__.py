"""Readers and writers: declared-schema Parquet tables, allocation CSV, earnings JSON, manifests."""
