"""Operators that prepare text corpora for language-model training.

Each module holds one operator. They take and return DataFrames, work on
whole texts, and keep every column of their input where they filter rows.
"""
