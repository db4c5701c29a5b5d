"""Sales and stock analytics for a retail chain, on Spark."""

__version__ = "0.1.0"
