"""Reading and writing: input tables, CSV and Parquet folders, the catalog and scratch space."""
