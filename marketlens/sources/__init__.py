"""Reading delivered files, landing them raw, and the layered Parquet warehouse."""
