"""Structured Streaming jobs that ingest Parquet files from landing directories.

Records can arrive months late or be corrected, and none may be dropped, so a watermark could never evict
state. The jobs therefore keep their state in tables on shared storage instead of the state store, and each
micro-batch writes only the rows it changes.
"""
