"""Readers and writers for landing-zone CSV files, the CSV feed and stored tables."""
