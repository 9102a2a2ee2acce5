"""Transform raw exports into per-capture database, index and file records."""
