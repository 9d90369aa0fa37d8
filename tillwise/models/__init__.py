"""Lightweight models fitted by aggregating feed data and applied as column expressions."""
