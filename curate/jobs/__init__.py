"""Batch jobs that read, process, write and report on data. All are safe to rerun after a failure."""
