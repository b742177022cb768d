"""Readers and writers with declared schemas (no schema inference)."""
