"""Readers and writers for files, databases and the SQL catalog."""
