"""Batch jobs that take input and output paths and compose sources, operators and models."""
