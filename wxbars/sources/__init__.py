"""Readers and writers: declared schemas for raw tables, CSV feeds and sinks."""
