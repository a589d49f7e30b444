"""Writers: keyed upsert tables, files, relational, key-value and document
stores. Transports to external systems take a client factory from the
caller; the payload of each is a plain DataFrame."""
