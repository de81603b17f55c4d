"""Structured Streaming jobs: sources, exactly-once sinks and stateful operators."""
