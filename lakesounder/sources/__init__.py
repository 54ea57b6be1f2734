"""Raw metadata sources: a live catalog, file storage, or the Parquet tables written by earlier runs."""
