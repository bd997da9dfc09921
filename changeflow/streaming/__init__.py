"""Streaming jobs (Structured Streaming) and the helpers that make them restartable.

Every job reads its input as a file stream, keeps its progress and state in a checkpoint
folder, and publishes results so that replaying a micro-batch after a failure writes
exactly the same output again.
"""
