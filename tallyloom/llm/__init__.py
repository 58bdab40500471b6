"""Operators that prepare a text corpus for training language models.

All operators follow these conventions, and each documents its own edge cases:

- Documents are rows with a `doc_id` and a `text`. Other columns are ignored, whatever their
  names. Operators that filter or rewrite documents preserve the input columns.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Duplicate rows and rows with a null `doc_id` are evaluated on their own text, like any other row.
- Empty input produces an empty result with the usual schema.

The rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
