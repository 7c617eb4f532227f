"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column:

- Null text is treated as an empty string, and text is never truncated.
- Null or duplicate ``doc_id`` values are allowed. Each operator documents how it ranks such rows.
- Other columns are never read, so their names cannot collide with output columns. Reporting operators
  omit them, and filtering operators pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import samewise

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(samewise)
