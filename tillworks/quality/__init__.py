"""Data quality profiling of deliveries, and reconciliation between pipelines."""
