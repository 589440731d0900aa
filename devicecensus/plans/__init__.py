"""Pipelines: source preparation, the device fact, reports and checks."""
