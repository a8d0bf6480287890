"""Batch jobs for the landing, lake and warehouse layers, and the warehouse report."""
