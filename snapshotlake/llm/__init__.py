"""Operators that prepare a text corpus for language-model training.

They score, filter, deduplicate, count and pack documents. Nothing else in the library imports this
package. Unless documented otherwise, null text is treated as empty, each input row is a separate
document regardless of its id, and output columns overwrite existing columns with the same name.
"""

from snapshotlake.session import pickle_package_by_value

pickle_package_by_value(__name__)
