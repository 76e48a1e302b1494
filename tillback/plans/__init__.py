"""Batch jobs that write to a store. Each job is atomic and idempotent."""
