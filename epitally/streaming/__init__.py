"""Structured Streaming jobs over cohort files that arrive incrementally.

Rates must include every patient row, however late it arrives, so none of these jobs uses a watermark.
"""
