"""Readers and writers: point tables, delivered point files and the text outputs of the queries."""
