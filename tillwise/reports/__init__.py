"""Per-store reports: machine-readable nested JSON and human-readable Markdown and HTML."""
