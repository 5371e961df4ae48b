"""coursefold: a Spark-native engine for course and book catalogs.

Three kinds of data work, each a set of DataFrame operators:

* harvest  -- turn raw pages of two paged JSON feeds into unified catalog records;
* recommend -- TF-IDF vectors over title and description, a same-category
  similarity self-join and the top neighbours of every item;
* browse   -- title search, facet filters, counts, pages and id lookups, run over
  whole request logs instead of one request at a time.

Importing the package does nothing; every function takes the caller's
``SparkSession`` or DataFrames.
"""

__all__ = ["schemas"]
