"""Structured Streaming pipelines for the live event feed."""
