"""Readers and writers: typed table scans, text and delimited files, reports."""
