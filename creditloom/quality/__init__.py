"""Data quality: profiling, checks, duplicate borrower keys, exclusions and record linkage."""
