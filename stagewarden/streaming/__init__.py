"""Structured Streaming jobs that process manifests and responses as they arrive.

Responses can arrive weeks out of order and must not be dropped, so these jobs use no watermarks.
"""
