"""Batch jobs: each reads a data folder, writes its outputs and returns its main result."""
