"""Text preparation for language model training: filtering, deduplication, labelling, mixing and packing.

Documents are rows with an integer ``doc_id`` and a string ``text``. Each operator reads only the columns listed in
its docstring, so additional columns may have any name. Document filters pass all columns through unchanged.
"""
