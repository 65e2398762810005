"""Batch jobs that write the lake's tables."""
