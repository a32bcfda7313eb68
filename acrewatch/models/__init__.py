"""Regression, clustering and curve fitting.

Any computation that scales with the row count runs as a Spark aggregation. Only matrices sized by the
number of features are collected to the driver.
"""
