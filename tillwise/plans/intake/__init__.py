"""Validate and decode landed API responses, and merge them into the stored feeds."""
