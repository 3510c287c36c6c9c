"""Structured Streaming jobs: live ingest and live panels.

Every job reads landed files as a stream with a declared schema and does
its work in ``foreachBatch``.  Each micro-batch writes only into folders
named by its batch id (overwritten on retry), so a batch replayed after a
restart from the checkpoint adds nothing twice.  Windowed results keep
their state in a landed table instead of executor memory: late rows still
count, and a restart loses nothing.
"""
