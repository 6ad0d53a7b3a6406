"""The schema of all quarantine tables: the raw record, kept for replay, plus its validation errors."""

from topicflow.sources.tables import TABLE_SCHEMAS

QUARANTINE_SCHEMA = (
    f"{TABLE_SCHEMAS['topic_records']}, reason string, bad_fields string"
)
