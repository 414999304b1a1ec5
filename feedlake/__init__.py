"""Turn raw feeds, change logs and keyed documents into clean, up-to-date tables with Spark."""

__version__ = "0.1.0"
