"""Operators that turn raw documents into training data for language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Unused columns pass through, unless the operator documents a fixed output schema. An output
  column overwrites an input column of the same name; temporary columns never do.
- Rows with the same ``key``, including null, are treated as duplicates of one document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
