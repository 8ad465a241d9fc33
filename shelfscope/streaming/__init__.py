"""Streaming jobs. Each processes all available input, checkpoints to ``output_dir`` and returns its output table.

Rerun a job with the same ``output_dir`` to resume after an interruption or to
ingest new files. Data can arrive arbitrarily late, so no job sets a watermark
or drops late rows. For high-cardinality keys, use Spark's RocksDB state store.
"""
