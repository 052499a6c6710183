"""Readers and writers: declared-schema table reads, CSV line parsing, report sinks."""
