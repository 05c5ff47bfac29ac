"""Data-quality checks, loads and reports for airport, airline and route tables, on Spark."""

__version__ = "0.1.0"
