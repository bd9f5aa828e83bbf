"""Structured Streaming jobs that incrementally update tables as new data arrives.

Events can arrive months late and must still be counted, so no job uses a watermark. Each micro-batch writes under its
own batch ID and reads only the output of earlier batches. Writes are therefore idempotent: a batch that Spark retries
after a restart overwrites its own output, and results do not depend on batch boundaries or restarts.
"""
