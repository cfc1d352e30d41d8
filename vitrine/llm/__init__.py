"""Corpus operators for preparing language-model training data.

Each module holds one operator with its own general interface and, at its
end, the job that applies it to the ``documents`` table of a tables folder.
"""
