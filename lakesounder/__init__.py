"""Lakesounder: a storage profiler for lakehouse tables, written as Spark jobs."""

__version__ = "0.1.0"
