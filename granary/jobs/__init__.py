"""Batch jobs that read from a source, write to a warehouse and are safe to rerun after an interruption."""
