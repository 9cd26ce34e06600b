"""Scans and sinks: raw files, warehouse layers, delimited text, relational
tables, serving snapshots and the behaviour topic."""
