"""Streaming jobs that reuse the batch operators to update stored tables as feed files arrive.

No watermarks are used, because feeds can be restated many days late and no row may be dropped.
"""
