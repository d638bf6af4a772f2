"""Word statistics and sentiment classification for batch and streaming messages on Spark."""

__version__ = "0.1.0"
