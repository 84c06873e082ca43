"""Clean metered taxi trips, load them into a star schema and analyse them with Spark."""

__version__ = "0.1.0"
