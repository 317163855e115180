"""Batch jobs: load, profile, publish, refresh, reconcile and merge.

Jobs that write output take a ``target`` directory. It defaults to a new subdirectory of the
shared scratch directory, which is suitable for trial runs.
"""
