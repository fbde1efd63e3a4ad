"""Readers and writers: station CSV text, ZIP archives, result text, downloads and stored tables."""
