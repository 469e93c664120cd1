"""Structured Streaming jobs over folders of arriving feed files: landing,
warehouse refresh, quarantine, and tables kept current per micro-batch."""
