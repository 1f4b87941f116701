"""Jobs over a store folder: each takes (spark, root) and returns its result."""
