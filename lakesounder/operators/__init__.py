"""Analyses implemented as DataFrame transformations. Each processes all tables in a data lake at once."""
