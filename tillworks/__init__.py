"""Sales transaction pipelines on Apache Spark: a data lake, a star schema and an event stream."""

__version__ = "0.1.0"
