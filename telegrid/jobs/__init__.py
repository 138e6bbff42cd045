"""Parameterized jobs that read DataFrames or directories and write tables, models and reports."""
