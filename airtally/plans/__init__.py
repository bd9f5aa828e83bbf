"""Batch jobs that orchestrate table reads and writes. Each job is safe to rerun after an interruption."""
