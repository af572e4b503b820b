"""Approximate aggregations and models for data science on the warehouse."""
