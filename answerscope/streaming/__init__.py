"""Structured Streaming jobs that keep the serving tables current as the dump's tables grow.

Every job reads new Parquet files of a table as they arrive, keeps its state (seen ids,
running aggregates, unmatched answers) in Spark's checkpointed state store, and writes each
micro-batch's changed rows into a change table partitioned by batch id. A replayed batch
rewrites only its own partition, so a restart neither loses nor doubles rows; the current
table is the latest row per key (or the sum of deltas per key) over the change table.
"""
