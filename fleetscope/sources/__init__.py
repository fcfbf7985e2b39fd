"""Readers and writers for telemetry tables and archive formats."""
