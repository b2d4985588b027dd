"""corpuslens: trend analysis over large collections of dated text, built on Spark.

The package turns harvested paper metadata (title, abstract, date, authors,
categories) into partitioned tables, cleans and scores the text, and answers
questions about publication volume, text length, authorship, the most common
words and word pairs, and how chosen terms rise and fall over time, with
least-squares trend lines and confidence bands.

Every operator is a function from DataFrames to a DataFrame made of Spark's
built-in expressions, so Catalyst plans it and the work spreads over the
cluster.

Layout:

* ``functions``  Column expressions: domain keys, period labels, lengths,
  token cleaning, bigrams, lemmas, sentiment, the t quantile.
* ``sources``    Table access, feed parsing, harvest selection and storage
  (reads and writes).
* ``operators``  Monthly metrics, term counts, trend fits and shares.
* ``plans``      End-to-end jobs: loads, reports, request validation, and the
  named query runners.
* ``streaming``  Structured Streaming versions of the feed ingest and the
  running counts.
"""

__version__ = "0.1.0"
