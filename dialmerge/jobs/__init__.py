"""Jobs over a folder of call tables: each takes (spark, tables_dir) and returns a DataFrame."""
