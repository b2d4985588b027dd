"""Operators that prepare text corpora for training language models.

Each module holds one operator: ``site_style`` (main text of web pages),
``vector_search`` (nearest neighbours), ``licenses`` (license notices),
``mixing`` (source mixtures), ``url_filter``, ``multiset_hash`` (document
fingerprints), ``simhash`` (near duplicates), ``packing`` (training
sequences), ``quality`` and ``toxicity`` (trained classifiers). ``queries``
runs each of them over a folder of tables.
"""
