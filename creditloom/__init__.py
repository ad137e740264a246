"""Consumer-loan analytics on Spark: cleaning, credit scoring, servicing and portfolio reports.

Each domain package contains DataFrame transformations and a ``queries`` module that applies them
to a directory of input tables. See the README for an overview.
"""
