"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Most jobs also expose their underlying
DataFrame transformation for use with other sources. Jobs that write output take a ``namespace``;
if it is omitted, they write to a scratch namespace as a dry run.
"""
