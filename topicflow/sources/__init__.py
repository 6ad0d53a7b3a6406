"""Data sources for records, events, rules and IP address ranges."""
