"""Structured Streaming operators, and the queries that connect them to sources and sinks."""
