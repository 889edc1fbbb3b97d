"""Batch jobs, which perform all writes.

A job takes the :class:`~muster.sources.inputs.Inputs` and a :class:`~muster.sources.storage.Warehouse`, is safe to
rerun after an interruption, and returns an :class:`~muster.jobs.report.Outcome`. Each job has a wrapper that takes
``(spark, data_dir)``, runs the job in a scratch warehouse and returns its output.
"""
