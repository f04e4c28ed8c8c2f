"""kindred: find users with similar interests from what they post, on Spark.

The package turns raw feed records (batch dumps, compressed archives and a
live message stream) into per-user vocabularies, forward and inverted word
indexes, and vocabulary-overlap matches between users. Every step is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function so batch and
streaming jobs share the same logic and Catalyst sees one plan end to end.

Layout:

- ``kindred.sources``: schemas and readers for posts, messages, archives and
  the delimited vocabulary file.
- ``kindred.functions``: column expressions (text cleaning, tokenizing, time
  parsing, JSON validation).
- ``kindred.operators``: relational building blocks (vocabularies, indexes,
  matching, graph ranking, sketches, upserts, quarantines, models).
- ``kindred.streaming``: Structured Streaming jobs over the live feed and the
  archive drop folder.
- ``kindred.plans``: the named jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
