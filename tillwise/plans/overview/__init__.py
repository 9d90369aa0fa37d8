"""The diagnosis report and dashboard that summarise the marts."""
