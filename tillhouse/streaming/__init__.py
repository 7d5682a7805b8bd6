"""Structured Streaming jobs. Watermarks are not used, so that late data is never dropped."""
