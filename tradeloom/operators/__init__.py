"""Transformations from DataFrames to DataFrames.

Arguments named ``facts`` are raw trade figures, and arguments named ``trade`` are the output of
:func:`tradeloom.operators.cleaning.clean_trade`. Monetary values stay decimal throughout.

Results are lazy, with two exceptions: operators that join a computed lookup table to the facts check its size
eagerly, and iterative operators checkpoint their iterations.
"""
