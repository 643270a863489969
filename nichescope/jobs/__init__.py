"""Batch jobs that read input tables and publish stored tables to a target folder."""
