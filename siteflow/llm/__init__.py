"""Operations on text corpora: deduplication, filtering, scoring and training-data output.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame; ``queries`` holds the thin jobs that
apply them to a folder of tables.
"""
