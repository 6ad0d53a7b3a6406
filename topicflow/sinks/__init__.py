"""Sinks that are idempotent under batch replay: message directories, topics, tables and the flow monitor."""
