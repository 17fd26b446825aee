"""Structured Streaming jobs that keep marts current as input rows land.

Every job reads its inputs with ``readStream`` from the folder where they land,
keeps its progress in a checkpoint below the shared folder, and writes output so
that replaying a micro-batch after a failure neither loses nor repeats rows.
"""
