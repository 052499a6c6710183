"""Incremental versions of the log jobs on Structured Streaming.

Every job reads its table as a stream of arriving Parquet files, keeps its
state in Spark's checkpointed state store, and publishes each micro-batch's
output into a partition named after the batch id.  A batch that is replayed
after a failure overwrites its own partition, so outputs are exactly-once
even though ``foreachBatch`` is at-least-once; a stop and restart with the
same folder resumes from the last committed batch.  Keyed results are
merge-on-read: each batch writes the keys it changed, and readers take each
key's newest value (the values only ever grow, so "newest" is the maximum).
"""
