"""Incremental jobs on Structured Streaming.

Raw extract files arriving in a folder are read as a stream with the declared
raw schema and prepared by the same expressions as the batch jobs.  Results
that are updated in place (daily totals, KPIs, the user table) are kept as
versioned snapshots written per micro-batch, so a replayed batch rewrites its
own version and never counts twice.
"""
