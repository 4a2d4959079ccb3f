"""Composed jobs: the employee cleaning pipeline, reports and one entry point per query."""
