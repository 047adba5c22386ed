"""Joins, running aggregates and graph algorithms that stay distributed under heavy key skew."""
