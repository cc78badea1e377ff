"""Preparing text corpora for language-model training.

Each module holds one operator, a ``DataFrame -> DataFrame`` function that keeps
every row and the whole of every text:

``exact_dedup``   equal texts, found by length, prefix hash and full hash
``simhash``       near copies, as connected fingerprints of few differing bits
``suffix_dedup``  long byte strings that occur more than once
``perplexity``    text statistics and n-gram perplexity bands per language
``secret_scan``   credentials, by pattern and by compression novelty
``bpe``           byte-pair encoding and decoding
``packing``       documents cut into training sequences of fixed length
``chat``          conversations as token sequences with a loss mask
``page_text``     main text of web pages
``warc``          captures assembled from web-archive records
``sharding``      a reproducible shuffle of all rows into shards
``alignment``     tokens of two tokenizers aligned, and how often their ids meet
``prefix_tree``   what conversations share from their first turn on

``queries`` has one ``(spark, data_dir)`` function per named query over the
``documents``, ``pages`` and ``conversations`` tables.  Nothing else in the
library imports this package.
"""
