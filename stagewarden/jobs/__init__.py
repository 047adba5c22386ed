"""Batch jobs that persist their results and are safe to rerun after an interruption.

Without ``output_dir``, a job performs a trial run that writes to a new folder on shared storage.
"""
