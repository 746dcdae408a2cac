"""Readers and writers: raw inputs, files and published tables."""
