"""The week-over-week report and each of its sections."""
