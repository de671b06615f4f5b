"""Idempotent writers for Parquet tables, topic folders and the raw landing zone."""
