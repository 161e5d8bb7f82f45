"""Readers and writers at the edge: topic logs, relational tables, Avro files."""
