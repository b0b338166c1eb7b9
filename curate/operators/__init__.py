"""DataFrame transformations.

Each is designed for skewed input, where one key, file or set of duplicates accounts for a third of all rows:
it reduces rows before the shuffle, uses only window partitions of bounded size, or splits hot keys.
"""
