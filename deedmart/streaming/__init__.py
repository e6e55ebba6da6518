"""Tables updated incrementally by Structured Streaming as records, lines and releases arrive."""
