"""Building training data for language models from stored document tables.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to the stored tables:

- ``suffix_tree``: text log probability from a probabilistic suffix tree
- ``language_id``: language by compression against per-language dictionaries
- ``site_quality``: document quality shrunk through host and path posteriors
- ``simhash``: near-duplicate groups by 64-bit fingerprints
- ``url_rules``: allow/block verdicts by nested URL prefix rules
- ``prefix_bpe``: byte-level BPE encoding by prefix dynamic programming
- ``token_store``: token ids in patched frame-of-reference blocks
- ``pivot_search``: nearest neighbours by a permutation index
- ``packing``: cost-balanced packing of documents into sequences
- ``bottom_k``: bottom-k sketches of word shingles
- ``vector_codes``: vectors compressed to short codes by product quantization
- ``exact_copies``: exact duplicates by two passes over a Bloom filter
- ``word_runs``: stretches in which the same few words repeat

Functions that run inside tasks are shipped by value, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
