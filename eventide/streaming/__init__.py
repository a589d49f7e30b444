"""Structured Streaming forms of the analyses.

Each job reads a stream (a replayed table here, Kafka or files in
production), keeps its state in the checkpoint, and writes to an
idempotent sink, so a stopped job resumes with no lost or repeated
output.
"""
