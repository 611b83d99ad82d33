"""Structured Streaming jobs over the status feed, delivered files and the flights table.

Each job reads its source as a stream, keeps its state in the checkpoint and
writes an exactly-once sink, so a stopped job restarted on the same
checkpoint resumes without loss or repeats. ``availableNow`` runs process
everything that has arrived and stop; the same plans run continuously with
any other trigger.
"""
