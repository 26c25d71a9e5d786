"""Jobs over the raw feeds: each takes (spark, folder) and returns a DataFrame."""
