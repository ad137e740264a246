"""Spark ML models trained on the loan extract, and univariate risk factor analysis."""
