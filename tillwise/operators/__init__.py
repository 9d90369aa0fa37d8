"""DataFrame transformations that process the feeds of all stores at once, keyed by ``store_id``.

The data can be heavily skewed towards a single store. A store's rows are therefore shuffled to one
task only after being reduced to a bounded size, such as one row per day or the top N rows.
"""
