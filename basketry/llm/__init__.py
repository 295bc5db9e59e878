"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and share these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Texts are processed whole. Task memory scales with the longest text, not with the partition size.
- Reporting operators return one row per input row and only their own columns. Filtering operators
  return the input columns unchanged. Additional input columns may therefore have any name.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
