"""Structured Streaming forms of the telemetry jobs."""
