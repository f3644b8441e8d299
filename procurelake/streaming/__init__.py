"""Structured Streaming jobs: continuous refinement and the daily award summary."""
