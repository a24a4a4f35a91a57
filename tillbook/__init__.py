"""PySpark jobs for a card acquirer's table loads, data marts, reports and data quality checks."""

__version__ = "0.1.0"
