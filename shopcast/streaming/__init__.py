"""Structured Streaming jobs over arriving files and order lines.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch to a folder named after the batch id with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it.
"""
