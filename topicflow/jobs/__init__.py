"""Preconfigured entry points for the jobs that write tables or messages.

Each takes a Spark session and the input table directory, runs to completion in a new directory under
``spark.checkpoint.dir``, and returns its output, read back from that directory.
"""
