"""Readers and writers: XLSX workbooks, result exports and per-exam output files."""
