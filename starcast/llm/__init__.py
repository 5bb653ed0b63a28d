"""Text corpus preprocessing for language model training.

Operators read `doc_id` and `text` from a DataFrame of documents. Unless documented otherwise:

* Null text is treated as empty, and text is never truncated.
* Each input row gets its own result, including duplicates and rows with a null or repeated `doc_id`.
* Empty input produces empty output.
* Other columns are ignored regardless of name, and filters pass them through unchanged.

Executor-side code is pickled by value and shipped with each task, so executors do not need the
package installed. That code must therefore not depend on the rest of Starcast.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
