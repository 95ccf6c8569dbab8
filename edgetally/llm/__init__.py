"""Operators that prepare a text corpus for training language models.

See ``README.md`` in this folder for the list. Nothing else in the library depends on this package.

All operators handle input the same way (see :func:`corpus.deduplicate_by_id`): rows with a null id
are dropped, rows are deduplicated by id, null text is treated as empty, unreferenced columns are
never read, and empty input produces an empty result.
"""
