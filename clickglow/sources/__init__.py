"""Data sources: Parquet tables, message topics, counters and archive replays."""
