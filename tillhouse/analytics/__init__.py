"""Marts and reports over typed members, receipt lines and daily summaries."""
