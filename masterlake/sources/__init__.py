"""Readers for the landing zone, its files, and directories of Parquet tables."""
