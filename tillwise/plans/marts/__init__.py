"""The four all-time data marts and their underlying rollups."""
