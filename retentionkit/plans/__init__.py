"""Jobs: named entry points of (spark, tables_dir) that read the raw tables and return a DataFrame."""
