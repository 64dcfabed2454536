"""Operations for preparing text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames or columns in,
DataFrames or columns out) and needs nothing from the other operators. ``jobs`` applies
the operators to whole tables.
"""
