"""Readers and writers for typed tables, uploaded workbooks and CSV files, and job outputs."""
