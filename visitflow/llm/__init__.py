"""Preparing document corpora for language-model training.

Each module is one operator on a DataFrame of documents (``doc_id``, ``text`` and any other
columns); ``queries`` applies them to the tables of a folder.
"""
