"""Text corpus preparation for language model training: scoring, filtering, deduplication and packing.

A *corpus* is a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators select only the
columns they need, so extra columns never cause name collisions. Null text is treated as empty.
Each operator's docstring describes how it handles null ids, duplicate rows and empty tables.
"""

from lotwatch.cluster import register_pickle_by_value

register_pickle_by_value(__name__)
