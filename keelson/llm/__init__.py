"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies them to the
tables of an input folder. Operators take DataFrames, keep unknown columns out of their way, and
write intermediate tables only to the cluster's shared checkpoint folder.
"""
