"""Readers and writers: raw table schemas, file formats, stage tables."""
