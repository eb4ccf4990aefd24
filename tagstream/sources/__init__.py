"""Readers and writers: landed tables, the raw JSON feed and the keyed tables."""
