"""End-to-end jobs that read input files or tables and write their results to disk.

Batch jobs fail if the output directory is not empty. They write each result to a subdirectory,
quarantine invalid input lines in ``rejected/<input>``, and return the main result.
Refresh and streaming jobs write incrementally to a dedicated directory.
"""
