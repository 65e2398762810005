"""Models for imputing values missing from the source data."""
