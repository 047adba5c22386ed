"""Declared schemas and readers for landed responses and the dashboard files."""
