"""Preparing text for language-model training: cleaning, deduplication, mixing and packing.

Each module holds one operator (DataFrame in, DataFrame out) with its own
parameters; ``strata.llm.jobs`` applies them to a folder of tables. Nothing
else in the library imports this package.
"""
