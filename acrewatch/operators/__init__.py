"""Reusable DataFrame operators that are independent of the source table."""
