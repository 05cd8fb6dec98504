"""Readers, writers and table storage for any Hadoop-compatible file system."""
