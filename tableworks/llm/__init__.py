"""Preparation of language-model training data, one operator per module.

``bpe`` encodes and decodes byte-level BPE, ``exact_dedup`` and ``simhash`` find copies,
``quality`` and ``toxicity`` score texts, ``secret_scan`` finds credentials, ``html_text``
extracts articles from web pages, ``warc`` archives and indexes them, ``packing`` fills
training sequences and ``code_search`` finds nearest binary codes. ``lm_score`` says how likely
texts are, ``spelling_variants`` groups misspellings and ``collocations`` mines phrases.

Each module has a general operator on DataFrames and a ``*_report(spark, folder)`` job over
the Parquet tables ``documents``, ``pages``, ``labels`` or ``embeddings`` of a folder.
"""
