"""Batch jobs that read the logs, write their outputs and can be rerun after an interruption."""
