"""Readers and writers: typed tables, raw JSON and CSV lines, reports and stored results."""
