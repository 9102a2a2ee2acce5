"""Streaming jobs that update stored tables as exports arrive.

Each job takes a stream and a store and returns a ``DataStreamWriter``, which ``feeds.start`` runs. Every micro-batch
is applied as one idempotent transaction, so a job can stop at any point and resume.

Exports must be processed however late they arrive, which rules out watermarks. State with one row per file or uptime
period is kept in Spark's state store. State that would grow with every capture is kept in stored tables instead,
where each micro-batch reads only the affected weeks and servers.
"""
