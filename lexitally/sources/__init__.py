"""Readers and writers for text folders, count files, reports, keys and stored tables."""
