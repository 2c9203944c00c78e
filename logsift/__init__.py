"""Search-log and text-corpus analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
