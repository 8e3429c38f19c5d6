"""Readers and writers: stored tables, landed records, JSON and CSV exports."""
