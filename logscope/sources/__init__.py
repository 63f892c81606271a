"""Readers of raw log lines, archives, incidents, and table writers."""
