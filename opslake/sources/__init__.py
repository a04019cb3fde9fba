"""Readers for tables, folders, delimited text, workbooks, archives and event feeds."""
