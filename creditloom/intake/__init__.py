"""Ingestion of the wide loan extract: splitting it into entities and loading CSV deliveries."""
