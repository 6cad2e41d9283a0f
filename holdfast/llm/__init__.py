"""Text corpus preprocessing for language-model training. Nothing else in Holdfast depends on this package.

Operators read the columns ``doc_id`` and ``text`` of a document table, or ``page_id``, ``url`` and ``html`` of a
page table. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- ids may be null or duplicated, and reports have one row per input row;
- filters return the input columns unchanged, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
