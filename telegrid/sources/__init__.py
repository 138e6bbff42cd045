"""Readers for tables and delivered files, and crash-safe table writers."""
