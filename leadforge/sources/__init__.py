"""Table schemas, readers, sinks and keyed (upsert) tables."""
