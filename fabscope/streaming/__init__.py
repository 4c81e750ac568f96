"""Structured Streaming jobs over arriving dicing telemetry."""
