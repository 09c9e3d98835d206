"""Readers and writers: tables, CSV files, stored pages, reports, databases and the warehouse."""
