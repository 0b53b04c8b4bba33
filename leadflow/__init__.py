"""Model-driven lead and guest enrichment on Apache Spark."""

__version__ = "0.1.0"
