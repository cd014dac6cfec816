"""Batch jobs over landed topics, and the stored tables they publish."""
