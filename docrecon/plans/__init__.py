"""Batch jobs: chains of operators that read inputs, write layer tables and return results."""
