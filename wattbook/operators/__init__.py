"""Reusable relational steps shared by several jobs."""
