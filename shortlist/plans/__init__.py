"""Batch jobs: each reads its inputs from paths, runs operators and publishes tables."""
