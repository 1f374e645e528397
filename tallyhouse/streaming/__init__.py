"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

These reports accept arbitrarily late data, so none of them uses a watermark. Each job resumes from
the checkpoint in its output folder without losing or duplicating rows.
"""
