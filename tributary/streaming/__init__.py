"""Streaming forms of the jobs.

Every stream reads files with a declared schema and keeps a checkpoint, so a
stopped job resumes where it stopped: the file source remembers which files
it consumed, Spark's state store keeps running aggregates, and sinks either
commit through the file sink's log or overwrite the output folder of the
micro-batch being (re)written.
"""
