"""Readers for typed tables and for delimited text files in two dialects."""
