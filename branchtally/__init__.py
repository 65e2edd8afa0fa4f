"""Sales analytics for a retail bank on Spark: load dirty sources, build a fact table, report and forecast."""

__version__ = "0.1.0"
