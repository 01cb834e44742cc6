"""Operations for preparing text corpora for language-model training.

Each module holds one operation over a table of documents. An operation reads
only the columns it is told about, so further columns of any name may be
present. ``queries`` applies each one to a ``documents`` table.
"""
