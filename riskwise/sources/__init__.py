"""Declared input schemas, readers and table sinks."""
