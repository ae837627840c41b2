"""Structured Streaming jobs over append-only, file-based input tables.

Each job processes all available data and returns its cumulative result. Rerunning it with the same ``output_dir``
resumes from its checkpoint. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
