"""Readers and writers for input tables, raw files, the lake, the catalog and the master database."""
