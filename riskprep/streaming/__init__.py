"""Structured Streaming jobs.

Each job reads its input files as they arrive and checkpoints to the output directory, so rerunning it
with the same directory resumes without losing or duplicating rows. By default a job processes all
available data and returns its output table; see :class:`~riskprep.streaming.runner.Pace`.

Hospital data can arrive weeks late and late rows must not be dropped, so no job uses a watermark.
Jobs that deduplicate keep their state in RocksDB on the executors' disks.
"""
