"""Query functions of (spark, base_path) and whole jobs built from the operators."""
