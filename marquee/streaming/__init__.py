"""Structured Streaming versions of the view and rating stores."""
