"""Readers and writers for input files, warehouse tables and job-managed tables."""
