"""Scalar functions implemented as Spark SQL expression builders.

Each builder takes SQL expressions and returns one, so the same definition works in ``selectExpr``,
lambda bodies and the functions registered for user SQL. None of them runs Python per row, fails
on malformed input, or depends on the session's time zone or ANSI mode.
"""
