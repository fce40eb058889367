"""Prepare text corpora for language model training: filtering, deduplication, pseudonymisation and tokenisation.

Operators take a DataFrame and the names of the input columns. Unless documented otherwise, they return
every input row, including duplicates, with result columns added. An input column with the same name as
a result column is replaced, and all others pass through. Empty input produces an empty result.
"""
