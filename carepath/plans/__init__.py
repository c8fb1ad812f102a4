"""Composed jobs: the analyst table, its checks, reports, loads and refreshes."""
