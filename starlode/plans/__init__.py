"""Execution plan utilities: lineage truncation, skew handling, ranking and concurrency."""
