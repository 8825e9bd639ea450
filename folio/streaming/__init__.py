"""Structured Streaming jobs: staged dump files and the edition edit feed.

Each job reads files as they are staged (an explicit schema, no inference),
keeps its progress in a checkpoint folder so a restart neither skips nor
repeats input, and writes each micro-batch into its own ``batch_id=N`` folder
with overwrite, so replaying a batch after a failure rewrites the same rows.
"""
