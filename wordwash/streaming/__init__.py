"""Structured Streaming jobs over raw topic records. All resume from their checkpoint on restart."""
