"""Readers, line parsers, validation and sinks."""
