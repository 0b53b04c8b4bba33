"""Structured Streaming jobs: the agent runner, SQL table jobs and stateful monitors."""
