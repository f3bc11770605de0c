"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` runs them on a directory of tables. Unless
documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- IDs are passed through and may be null or duplicated. Duplicate rows produce duplicate results.
- An empty input produces an empty result with the usual schema.
- Reports ignore unused columns. Filters and text transformations pass them through unchanged,
  regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
