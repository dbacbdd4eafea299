"""Batch jobs that move data between the layers of a lake. Each is safe to rerun after a failure."""
