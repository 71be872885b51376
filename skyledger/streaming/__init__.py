"""Structured Streaming jobs that keep an environment up to date as writes arrive."""
