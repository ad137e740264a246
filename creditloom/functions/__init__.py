"""Column expressions for the formats and conventions of loan data.

All expressions use built-in Spark functions and return the same results regardless of the
session's time zone and ANSI mode.
"""
