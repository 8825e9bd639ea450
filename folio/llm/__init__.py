"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a data folder. Work on texts runs inside Spark tasks over Arrow
batches, and Spark's joins and aggregations move whatever has to meet.
"""
