"""Structured Streaming forms of the jobs.

Jobs that only transform rows are one append query each, into a folder that keeps its own log of finished
micro-batches (``common.append``).  Jobs with several outputs write each micro-batch into ``batch_id=<n>``
partitions with dynamic partition overwrite, so a batch that Spark replays after a failure rewrites exactly its
own files.  Either way output is exactly once across restarts.  The default trigger is a 3-second
processing-time trigger; ``{"availableNow": True}`` drains what has landed and stops.
"""
