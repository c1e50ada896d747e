"""Incrementally maintained tables that write only the changes from each batch.

Every step is idempotent, can be retried after an interruption, and produces the same rows as a full rebuild.
"""
