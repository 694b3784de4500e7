"""Batch jobs that chain sources and operators, and write their results."""
