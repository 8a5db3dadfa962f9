"""Batch jobs that take input and output directories."""
