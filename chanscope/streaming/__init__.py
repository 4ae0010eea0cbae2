"""Structured Streaming jobs over fetch runs and label events landing as files."""
