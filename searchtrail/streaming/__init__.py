"""Structured Streaming jobs. All jobs retain late-arriving rows and resume from their checkpoint directory."""
