"""Readers, parsers and sinks: all code specific to a file format or storage backend."""
