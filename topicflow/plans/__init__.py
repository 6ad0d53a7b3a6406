"""Per-topic processing plans: the declared schema and the SQL or rules that transform its messages."""
