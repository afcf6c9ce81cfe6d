"""Structured Streaming: cleaning files as they land, and the watcher's plan as a stream."""
