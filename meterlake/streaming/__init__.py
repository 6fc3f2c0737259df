"""Structured Streaming jobs that incrementally update tables as files land.

Each ``start_`` function takes a lake and a ``FileStreamSource`` and returns its running queries. Checkpoints are
stored in the lake, so a job that is stopped at any point resumes without losing or duplicating rows.
"""
