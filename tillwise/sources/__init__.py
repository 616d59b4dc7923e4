"""Readers for the source tables and feeds, and storage for job outputs."""
