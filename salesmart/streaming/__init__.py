"""Structured Streaming jobs: continuous CSV loading and continuously maintained sales views."""
