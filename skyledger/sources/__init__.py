"""Readers for the warehouse's data sources: the weather API, its JSON, CSV files and databases."""
