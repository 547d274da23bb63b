"""Structured Streaming jobs for running statistics over ticks and bars."""
