"""DataFrame -> DataFrame building blocks of the related-items computation.

The basket, pair and neighbour operators accept ``by``: extra grouping
columns (for example a day) so one job can compute many independent slices at
once without mixing them.
"""
