"""Data quality checks for service responses and the warehouse tables derived from them."""
