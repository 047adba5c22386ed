"""Sinks that publish findings to Spark catalog tables or a relational database."""
