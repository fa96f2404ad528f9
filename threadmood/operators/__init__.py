"""Reusable DataFrame transformations for jobs and queries."""
