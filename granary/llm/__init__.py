"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are rows with `doc_id` and `text` columns. Unless documented otherwise, null text is treated as empty,
duplicate rows get no special handling, empty input produces empty output, and an added column overwrites any input
column of the same name. Task memory usage scales with the longest text, not with the table size.
"""

from granary.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
