"""Servicing and credit feed processing: incremental table updates and historical queries."""
