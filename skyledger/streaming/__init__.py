"""Incremental jobs that update tables as data arrives and resume after a restart."""
