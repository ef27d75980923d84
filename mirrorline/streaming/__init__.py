"""Structured Streaming jobs. Their results do not depend on batch boundaries, arrival order or restarts."""
