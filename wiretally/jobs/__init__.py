"""Batch jobs that write and maintain catalog tables."""
