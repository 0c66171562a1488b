"""Structured Streaming jobs. Each resumes from the checkpoint in its output folder with exactly-once semantics.

A job processes the available data and returns, or runs indefinitely if ``every`` sets a trigger interval such as
``"30 seconds"``. Jobs on the live feed accept arbitrarily late events.
"""
