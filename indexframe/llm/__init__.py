"""Text corpus preparation for language models: cleaning, deduplication, mixing and packing.

The rest of the library does not depend on this package.
"""
