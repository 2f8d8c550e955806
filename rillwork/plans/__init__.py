"""Predefined jobs and reports, organized by domain.

A report is a function that takes ``(spark, source)`` and returns a DataFrame. A job also takes a
:class:`~rillwork.streaming.job.JobConfig`, writes its outputs, then reads back and returns the primary output.
"""
