"""Reusable plan shapes: sized broadcast joins, latest-row-per-key, distinct rows."""
