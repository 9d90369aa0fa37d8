"""Runnable queries and jobs: functions of ``(spark, source)`` that apply operators to feeds.

``source`` is the directory containing the feeds. A query only returns its result. A job also takes
an ``output`` location, publishes its tables there and returns a result read from those tables.

Each query has equivalent DuckDB SQL in a ``.sql`` file of the same name; see ``statements``.
"""
