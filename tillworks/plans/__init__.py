"""Utilities for controlling Spark plan execution, and reference SQL for cross-checking results."""
