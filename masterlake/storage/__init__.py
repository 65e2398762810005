"""Storage layer: atomically updated catalog tables and scratch space on shared storage."""
