"""Skew-resistant joins, sorts and graph algorithms for lakes dominated by one table, database or file."""
