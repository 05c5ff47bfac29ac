"""Batch jobs that write tables and reports and are safe to rerun after an interruption."""
