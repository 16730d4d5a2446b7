"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Its operators follow these conventions:

- Column names are passed as arguments. When input columns are passed through, an added column
  overwrites any input column of the same name; no other names are reserved.
- Ids may be duplicated or null. Rows are ordered by ascending id with nulls last, and ties are
  broken by a content hash.
- An empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed in ``spark.checkpoint.dir``, so calling an operator triggers
  Spark jobs, and losing an executor doesn't affect the results.
"""
