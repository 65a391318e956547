"""coldstock: a Spark-native loader and analytics engine for cold-store stock reports."""

__version__ = "0.1.0"
