"""Structured Streaming jobs over log files as they arrive in a landing folder.

Files are taken in arrival order (``maxFilesPerTrigger`` per micro-batch) and each
micro-batch is written idempotently under its batch id, so a batch replayed after a failure
overwrites its own output and the checkpoint guarantees every file is taken exactly once.
"""
