"""Continuous forms of the ingest, dedup and monitoring jobs (Structured Streaming).

``live`` keeps result tables right while notices land in any order; ``jobs`` has
streams whose output is final, written by ``runner`` to exactly-once file sinks.
Both keep their progress in a checkpoint, so a restarted query neither loses nor
repeats output.
"""
