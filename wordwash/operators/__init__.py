"""DataFrame operators.

Operators that analyse cleaned text take posts with a ``words`` column, as added by
:meth:`wordwash.operators.cleaning.Cleaner.with_words`. Those that don't need words grouped by post
take one row per word occurrence instead, as returned by ``Cleaner.each_word``.
"""
