"""Continuous versions of the ledger jobs on Structured Streaming.

Sources are Parquet folders read with their declared schema. Sinks are
Parquet tables written from ``foreachBatch``, one ``batch_id`` partition per
micro-batch; a micro-batch replayed after a failure finds its partition
already committed and writes nothing, and together with the checkpoint
(which records source offsets and operator state) every input row is
applied exactly once across stops and restarts.
"""
