"""rowsmith: turn messy staff records into clean, typed tables and report on them with Spark."""

__version__ = "0.1.0"
