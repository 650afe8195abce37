"""Structured Streaming: landing folder -> bronze -> silver -> gold, with restarts."""
