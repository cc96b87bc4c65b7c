"""Readers and writers: landed tables, the versioned table store, parsers of
landed payloads and pages, and the JDBC sinks."""
