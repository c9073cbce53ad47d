"""Readers for raw inputs and the store for job outputs."""
