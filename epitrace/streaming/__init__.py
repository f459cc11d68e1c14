"""Structured Streaming versions of the index-date, lab-flag and day-fact jobs."""
