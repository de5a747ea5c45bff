"""Sources and sinks: the weekly CSV export feed and CSV files."""
