"""Read-only reports on the landing zone and the bronze tables."""
