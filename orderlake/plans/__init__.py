"""Batch jobs. Each takes a session and storage locations, and is safe to run again."""
