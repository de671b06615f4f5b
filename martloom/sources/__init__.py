"""Readers for stored tables, broker topics, change logs, API responses and binary messages."""
