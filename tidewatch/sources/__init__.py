"""Readers: stored tables, windowed telemetry scans, indicator files, saved lookups, landed pages."""
