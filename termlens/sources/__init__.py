"""Readers and writers for tables, raw text files and reports."""
