"""Readers for tables and landed files, and writers for sinks."""
