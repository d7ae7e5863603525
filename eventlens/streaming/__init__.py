"""Structured Streaming forms of the analyses.

A stream job reads a folder that keeps receiving log files (``readStream`` with
the table's declared schema), sets an event-time watermark of ``delay``
seconds on the log's own time, and writes to a checkpointed sink, so a stop and
restart neither loses nor repeats output. Window results are emitted once,
when the watermark passes the window's end (append mode); state older than
the watermark is dropped, so state stays bounded by the delay and the window
size, not by the length of the stream.
"""
