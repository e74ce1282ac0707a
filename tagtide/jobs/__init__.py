"""Batch jobs that publish messages, save state and write tables and reports."""
