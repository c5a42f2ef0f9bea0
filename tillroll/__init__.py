"""Incremental loading and analysis of a retail invoice ledger on Spark."""

__version__ = "0.1.0"
