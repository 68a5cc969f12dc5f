"""Preparing text corpora for language-model training: one module per
operator, each a set of Spark jobs over a table of documents."""
