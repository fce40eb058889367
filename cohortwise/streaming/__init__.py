"""Update tables incrementally with Structured Streaming.

Each pipeline has a function that starts a query on any streaming DataFrame and writes to a ``TableStore``.
The matching ``stream_*`` job runs it on a table's available files, waits for completion and returns the
result. When rerun with the same output directory, it resumes from its checkpoint and processes only new data.
"""
