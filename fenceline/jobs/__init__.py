"""Batch jobs that write to an output location. Each is safe to rerun after an interruption."""
