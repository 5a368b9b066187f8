"""Structured Streaming jobs that keep the bar store and its derived tables current.

Landed deliveries and JSON responses are read as file streams; every
micro-batch is applied with ``foreachBatch`` to versioned tables under a state
folder, and a checkpoint records which files were consumed. Writes of a batch
go to a folder named by the batch's epoch and replace any partial earlier
attempt there, so a restart neither loses nor repeats input. Readers merge the
versions on read (newest delivery wins, or first snapshot wins), which keeps
each batch's write proportional to the batch, not to the store; snapshots
written every few batches keep the merge on read bounded as the stream runs.
"""
