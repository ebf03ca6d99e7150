"""Structured Streaming jobs over the event logs.

Each job reads a log folder as a file stream and handles every micro-batch in
``foreachBatch``. Outputs of a batch are written under its batch id as a new attempt and then
committed by a marker; readers use the newest committed attempt per batch, so a replayed batch
replaces its rows without anything being overwritten, and the query checkpoint records source
progress.
Lateness is measured per row against the largest event time of everything read before it
(in log order), carried across batches in a small progress ledger, so results do not depend
on how the log is cut into batches.
"""
