"""Batch jobs. Each reads its input, applies operators and publishes zones and reports."""
