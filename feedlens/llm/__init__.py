"""Training data preparation for language models: filtering, deduplication, formatting and packing.

See README.md in this package for the operators. Nothing else in the library imports them.
"""
