"""Structured Streaming jobs over arriving event and order-line files.

Every stream reads Parquet files with a declared schema, checkpoints its
progress, and writes results keyed by micro-batch (epoch) so a batch replayed
after a restart overwrites its own output instead of adding to it.
"""
