"""Operators for preparing language-model training text on Spark.

Each module holds one operator, a function from DataFrames to DataFrames with
its parameters as arguments, plus ``queries``, which applies the operators to
the tables ``documents``, ``benchmark``, ``pages`` and ``embeddings`` of a folder:

- ``repetition``: quality rules from repeated passages inside a document
- ``token_counts``: tokens per document under a unigram vocabulary
- ``secrets``: credentials, found by patterns and by learned formats
- ``url_templates``: allow or block URLs by learned path templates
- ``packing``: documents packed into fixed-length training sequences
- ``licenses``: licences of files and directories
- ``shared_passages``: word passages that occur more than once in a corpus
- ``warc``: compressed web archives, written and read
- ``simhash``: near-duplicate documents by fingerprint distance
- ``contamination``: benchmark passages inside training documents
- ``vector_codes``: embeddings compressed to a byte for each part
- ``fill_in_middle``: documents rearranged for filling in a middle part
- ``token_files``: token ids in compact binary files, written and read

``text_arrays``, ``suffix_arrays`` and ``components`` are shared helpers.
Nothing outside this package imports it.
"""
