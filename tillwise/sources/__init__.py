"""Read feeds and publish tables on any file system that Spark supports."""
