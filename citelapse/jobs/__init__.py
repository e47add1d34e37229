"""Batch jobs. Each writes its results and returns them as read back from the output path."""
