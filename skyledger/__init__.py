"""Skyledger: a Spark weather warehouse that turns API JSON into a star schema and reports."""
