"""Batch jobs that update a store. Each is safe to rerun after an interruption."""
