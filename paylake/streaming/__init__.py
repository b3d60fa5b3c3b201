"""Structured Streaming jobs over arriving raw files.

Every job keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off. Sinks are either Spark's file sink (exactly-once
through its own log) or a foreachBatch merge into warehouse tables that
records each processed batch id in the same atomic commit as its data, so a
replayed batch is skipped and no row is lost or doubled.
"""
