"""Keyword analyses and models beyond the standard reports."""
