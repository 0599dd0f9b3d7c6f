"""Batch jobs that write the lake layers. Each is safe to rerun with the same arguments."""
