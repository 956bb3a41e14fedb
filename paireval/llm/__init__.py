"""Preparation of large text corpora for training language models, as Spark jobs.

Modules:
  frames            running numpy code over Arrow batches, intermediate tables
  words             words, shingles and character n-grams of whole texts as hashes
  blocks            packed arrays as rows, so that tasks exchange numbers in bulk
  components        smallest id reachable over links
  token_lengths     exact histogram of encoded lengths
  graph_search      nearest neighbours through pruned graphs, one per shard
  packing           best-fit packing under conflicts
  line_windows      removal of repeated three-line windows
  toxicity          subword classifier of harmful texts
  language          word-level language labels from a conditional random field
  decontamination   benchmark passages inside documents
  class_ngrams      class-based language model
  archives          deduplicated WARC files
  set_join          documents linked by the overlap of their shingles
  chat_format       conversations as text with a loss mask, turn order checked
  filter_audit      what quality filters remove in every order
  vector_codes      vectors as short codes, codebooks searched by a metric tree
  queries           one function of (spark, data_folder) per job

Functions that run inside tasks are shipped by value, so executors need numpy
and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
