"""Explicit schemas and readers for the Parquet tables and the restaurant CSV exports."""
