"""Structured Streaming jobs over landed files and silver events.

Every job checkpoints below the shared warehouse folder and writes through
``foreachBatch`` into folders keyed by the micro-batch id, overwriting on a
replay, so a restart from the checkpoint neither loses nor repeats a batch.
"""
