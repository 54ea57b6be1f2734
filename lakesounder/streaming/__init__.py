"""Streaming jobs that update inventory tables from raw metadata that may be late, out of order or duplicated."""
