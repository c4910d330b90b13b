"""Structured Streaming jobs over a landing folder of incoming line files.

Each landed file holds (source_file, line_no, line) rows, one file per incoming
JSON-lines file. Streams read it with a declared schema; each micro-batch takes the
oldest unprocessed files up to a byte budget (1 GiB by default), so files are processed
in arrival order and a backlog after downtime is worked off in bounded batches rather
than one file at a time. Progress lives in a checkpoint folder; every sink
is written idempotently per micro-batch, so a restart after a failure neither loses nor
repeats a line.
"""
