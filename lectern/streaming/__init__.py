"""Structured Streaming jobs.

Each job reads a table (or a landing folder) as a stream, keeps its state in
Spark's checkpointed state store, and writes every micro-batch through
``lectern.streaming.sinks``: batch N goes to its own folder, replaced on
replay, so a restarted query neither loses nor repeats a batch. Aggregating
jobs run in update mode and the current table is the latest row per key;
appending jobs keep every batch's rows.
"""
