"""Structured Streaming jobs over the revision feed and review fetches.

Each job runs a file stream through ``foreachBatch``.  A micro-batch writes
its results and state under an epoch-numbered folder, then a commit marker;
a restarted query replays at most the last epoch, which either finds its
marker (and does nothing) or overwrites its own uncommitted folders.  Readers
only look at committed epochs.
"""
