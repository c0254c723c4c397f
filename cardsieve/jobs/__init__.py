"""Batch jobs that load and maintain the lake tables. Each is safe to rerun."""
