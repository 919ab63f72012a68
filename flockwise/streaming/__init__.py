"""Tables maintained incrementally with Structured Streaming."""
