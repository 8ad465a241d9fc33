"""Batch jobs: each reads its input tables from ``data_dir``, writes its outputs and returns its result.

Jobs that write outputs take an ``output_dir``. If it is omitted, they write to a
new directory under the cluster's shared directory.
"""
