"""Readers and writers: delivered table scans, raw frame files and combined series."""
