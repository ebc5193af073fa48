"""Structured Streaming jobs that consume the event topic and the landing directory."""
