"""Loan scoring: ten point rules, three weighted components, a final grade and related reports."""
