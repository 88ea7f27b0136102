"""Spark session and shared storage utilities used by jobs at runtime."""
