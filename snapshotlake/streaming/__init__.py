"""Structured Streaming jobs.

Each job takes streaming DataFrames and its target tables and returns a ``DataStreamWriter``.
Use ``runner.run_available_now`` to process the backlog and stop, or ``runner.start`` to keep the
job running. No job uses a watermark, because rows may arrive weeks late and must not be dropped.
"""
