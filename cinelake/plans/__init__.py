"""Batch jobs that read captures or staged documents and update stored tables."""
