"""Writers: date-partitioned history, replaced snapshots, keyed logs, frames and JDBC.

Every writer is idempotent per batch: a batch that is replayed after a failure
rewrites exactly the files it wrote before, so micro-batch retries and
restarted streams never duplicate rows.
"""
