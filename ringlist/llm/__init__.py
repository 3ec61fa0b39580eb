"""Operators that prepare a text corpus for training language models.

Every module holds one operator, general over column names and parameters, and the function
``(spark, folder of tables) -> DataFrame`` that applies it to a whole table. Nothing else in
the library imports this package.

``mixing``           source, language and topic weights by iterative proportional fitting
``vector_search``    nearest neighbours through learned, balanced partitions
``toxicity``         toxic passages by subword vectors
``main_text``        the article of a web page by minimum cut
``near_duplicates``  groups of near copies through an LSH forest
``packing``          fixed-length training sequences by first-fit decreasing
``line_dedup``       lines repeated across documents, found with Bloom filters
``outliers``         robust multivariate outliers among text statistics
``quality``          learned document quality by word and subword vectors
``warc``             web archives, written and read back by record boundaries
"""
