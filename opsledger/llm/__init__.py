"""Operators for preparing large text corpora for language-model training.

* ``toxicity``       clause-level toxicity scores from a weighted finite-state grammar
* ``line_dedup``     removal of lines that are boilerplate on their site
* ``simhash``        near-duplicate groups by 64-bit SimHash and multi-index hashing
* ``decontaminate``  benchmark passages found through an FM-index per shard of documents
* ``mixing``         min-cost-flow mixing of sources to target weights
* ``minhash``        one-permutation MinHash fingerprints
* ``lm``             hashed maximum-entropy language-model scores
* ``pii``            personal-data spans from patterns and a skip-chain CRF
* ``langid``         page language from text, markup, address and host evidence
* ``secrets``        credential findings filtered by a random forest
* ``warc``           web archives and the merged index of their captures
* ``hard_negatives`` hard negatives for anchors among labelled embeddings
* ``centroids``      clusters of embeddings by progressive centroid search

Each module takes and returns DataFrames. ``run`` binds them to a folder of tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in tasks travel with the job, so executors need not have the package installed.
register_pickle_by_value(sys.modules[__name__])
