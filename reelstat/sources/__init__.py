"""Readers and writers of ratings data: Parquet tables, delimited text, zip
archives, raw rating lines, triplet files and stored predictions."""
