"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes all available input in micro-batches and returns its table. Rerun it with the
same ``output_dir`` to resume after an interruption or to ingest new files. No job uses a
watermark, so late rows are never dropped, and the result does not depend on arrival order or
batch size.
"""
