"""Continuous loading of reports as they land, with Structured Streaming."""
