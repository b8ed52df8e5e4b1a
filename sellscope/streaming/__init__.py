"""Structured Streaming jobs over the arriving sell_out extract."""
