"""Prepare text corpora for language-model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package. ``jobs`` applies each operator to the stored tables.

Every operator follows these conventions, unless its docstring says otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are read as U+FFFD. Text is never truncated.
- Each input row is one document, so duplicate rows or ids produce duplicate results. A null ``doc_id`` is passed
  through and sorts after all other ids.
- Columns that an operator does not use are ignored, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Texts, passages and vectors are compared by 64-bit hash to avoid shuffling their contents.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
