"""Structured Streaming jobs that incrementally update tables in the lake.

Results are independent of batch boundaries and arrival order, and late data is never dropped.
Each job can be stopped at any point and restarted against the same lake.
"""
