"""Readers and writers for source tables, files, stored tables, the catalog and databases."""
