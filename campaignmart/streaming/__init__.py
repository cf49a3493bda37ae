"""Structured Streaming versions of the weekly jobs, reading from file sources.

Records and their duplicates can arrive weeks late, and none may be dropped or double-counted. Watermarks cannot
guarantee that, so the jobs keep their state in partitioned store tables rather than on the executors. Each
micro-batch commits its output, state and batch ID atomically.
"""
