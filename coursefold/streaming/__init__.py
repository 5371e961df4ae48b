"""Structured Streaming jobs over landed pages and request logs.

Every job reads its tables as file streams with a declared schema, keeps
its progress in a checkpoint under the shared work folder, and writes each
micro-batch attempt to its own folder under the batch id; readers keep the
latest attempt of each batch, so a batch replayed after a restart counts
once and nothing is ever overwritten.
"""
