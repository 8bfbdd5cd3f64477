"""Data sources and sinks: input tables, raw files, job outputs and the model registry."""
