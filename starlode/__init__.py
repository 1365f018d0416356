"""Review profiling, basket mining, similarity search and rating prediction on Spark."""

__version__ = "0.1.0"
