"""Structured Streaming: replaying an archived log as a stream, and the streaming jobs built on it."""
