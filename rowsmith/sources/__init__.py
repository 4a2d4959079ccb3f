"""Readers and writers: staged exports, landed CSV lines and production tables."""
