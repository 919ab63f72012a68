"""Data sources for points and sinks for results."""
