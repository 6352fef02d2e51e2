"""Bronze, silver and gold order tables, and the analytics built on them, for Apache Spark."""

__version__ = "0.1.0"
