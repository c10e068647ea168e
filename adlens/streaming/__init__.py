"""Structured Streaming versions of ingest, dictionary updates and running reports.

Every query keeps its progress in a checkpoint folder and resumes from it
after a stop, so arriving files are processed exactly once across restarts.
"""
