"""Readers and writers: landed tables, roll files, JSON indexes, saved pages and PDFs."""
