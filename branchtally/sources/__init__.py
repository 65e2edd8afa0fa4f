"""Sources and sinks: Parquet tables, CSV files, delivered files, databases and intermediate tables."""


class SourceError(ValueError):
    """An input is missing or does not have the declared columns."""
