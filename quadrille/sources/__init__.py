"""Readers and writers: raw text formats, ranking files and stored tables."""
