"""Structured Streaming jobs that read files from landing folders.

Each ``start_*`` function returns the running query and stores its checkpoint in its output
folder. Restarting with the same folders resumes the query without data loss or duplicates.
Without a ``trigger``, a query processes the available files and stops. No job drops late data.
"""
