"""Preparing text corpora for language-model training: scans, filters, deduplication, mixing,
ordering and packing, each as a Spark job over a table of documents."""
