"""Operators that turn a raw text corpus into training data for language models.

``archives``         ARC to WARC conversion, with revisit records for duplicate payloads
``wrappers``         main content extraction from web pages, using per-host wrapper induction
``language``         document- and span-level language identification
``quality``          perplexity scoring against a reference model, with per-language thresholds
``minhash``          near-duplicate clustering of texts
``embeddings``       near-duplicate clustering of vectors
``substrings``       removal of passages that occur in an earlier document
``decontamination``  detection of benchmark overlap in documents
``chat``             rendering of conversations as text segments with loss masks
``packing``          token packing into fixed-capacity sequences
``queries``          entry points for running the operators on a directory of Parquet tables

Spark handles partitioning, shuffles and joins; within a task, NumPy and Arrow process size-bounded slices. Operators
that add columns overwrite those of the same name and preserve all others. Invalid UTF-8 never fails a job: it is
decoded as U+FFFD for character-level operations and compared as raw bytes elsewhere.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
