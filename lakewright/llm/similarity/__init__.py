"""Near-duplicate detection for texts (``chosen_path``) and vectors (``lattice``).

Both collapse exact duplicates, hash the remaining items into buckets, compare within each bucket, and
return one row per item with its link count and connected component. Pairs are never materialised as rows.
"""
