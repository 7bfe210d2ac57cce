"""Operators that prepare a text corpus for training language models. Nothing else in litdex depends on them.

Each operator takes and returns DataFrames. Unless documented otherwise, it treats null text as
empty, passes unused columns through, and overwrites input columns that have the same name as an
output column.
"""
