"""Models trained on warehouse data. Each is fitted, saved to a directory and loaded for scoring."""
