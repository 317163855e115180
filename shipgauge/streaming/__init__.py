"""Tables maintained incrementally with Structured Streaming.

Each table has three functions: ``start_*`` starts its query on any streaming DataFrame,
``read_*`` reads the stored table, and ``stream_*`` backfills it from a data folder and returns
the result.

No query uses a watermark, because corrections can arrive weeks late and must still be applied.
State is therefore limited to one small row per order, which ``create_session`` configures to be
stored on disk in RocksDB.
"""
