"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame in, a DataFrame out);
``jobs`` applies them to whole tables.
"""
