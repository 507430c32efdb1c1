"""Structured Streaming jobs that update tables incrementally and can recover from an interruption at any point."""
