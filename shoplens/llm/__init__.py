"""Text-corpus operators for preparing language-model training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``jobs`` applies them to the tables of a corpus folder.
"""
