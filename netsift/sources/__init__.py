"""Readers with declared schemas, capture and input-file loaders, and sinks."""
