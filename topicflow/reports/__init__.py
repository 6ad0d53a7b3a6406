"""Batch reports on the stored tables. Each takes a SparkSession and the data directory.

An *event* is a row of ``track_events``, deduplicated in case its batch was written twice. A *device* is
a non-empty ``clt``. Dates are in UTC+8, and events are ordered by time, then ``record_id``.
"""
