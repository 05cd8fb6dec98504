"""Batch jobs that compose operators over the retail tables and produce their outputs."""
