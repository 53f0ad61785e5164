"""Build and maintain summary tables over fact tables with Spark."""

__version__ = "0.1.0"
