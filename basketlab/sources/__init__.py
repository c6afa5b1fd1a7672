"""Order-line sources: declared schemas, readers, quarantine and the keyed upsert."""
