"""Catalog namespaces, their Parquet tables, and scratch space on shared storage."""
