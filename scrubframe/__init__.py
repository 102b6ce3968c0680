"""scrubframe: composable PySpark operators that turn messy tables into analysis-ready ones."""

__version__ = "0.1.0"
