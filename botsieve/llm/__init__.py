"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and tokenize.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, words are delimited by ASCII whitespace (space and U+0009 to U+000D), null text is
treated as empty, and empty input produces empty output.

Nothing else in the library imports this package.
"""
