"""Data sources and sinks: input tables, CSV files, lake zones and the catalog."""
