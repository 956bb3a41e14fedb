"""paireval: audits of labelled text-pair datasets and evaluation of pair
classifiers, as Spark DataFrame jobs.

Modules:
  functions  column expressions (canonical text, labels, logits)
  sources    table readers and annotation-file parsers
  operators  DataFrame-to-DataFrame checks, leakage, scoring, metrics, selection
  plans      jobs that compose operators and write their outputs
  streaming  restart-safe streaming versions of ingest and monitoring jobs
  jobs       one function of (spark, data_folder) per query
"""
