"""Structured Streaming jobs that keep tables up to date as documents, results and log rows arrive.

Each job stores its checkpoint and tables in a workspace and resumes when restarted with the same one.
Without an ``interval`` it processes the available data and stops; with one it keeps running.
"""
