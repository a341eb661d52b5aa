"""Structured Streaming jobs: draining the stage into raw and maintaining clean."""
