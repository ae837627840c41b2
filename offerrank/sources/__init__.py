"""Readers, writers and stored tables. Paths can be on any Hadoop-compatible file system."""
