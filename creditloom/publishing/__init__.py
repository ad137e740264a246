"""Cleaned data for downstream consumers: catalog tables, a view, a snapshot and year partitions."""
