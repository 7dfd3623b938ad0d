"""Structured Streaming jobs over activity rows arriving as files.

Every job keeps its progress in a checkpoint folder and writes its results
with an idempotent micro-batch sink, so a restart resumes where the last
committed batch ended, without loss and without counting anything twice.
"""
