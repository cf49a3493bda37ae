"""Warehouse readers, and writers for tables, files and audit records."""
