"""Reward allocation, Merkle commitment and claim audit as Spark jobs.

The package turns a music platform's versioned activity tables into a pro-rata token
allocation, publishes it as CSV/JSON earnings lists and claim lists, commits each
campaign's list to a sorted-pair Merkle tree (Keccak-256 by default), and audits the
distributor transactions that pay it out, in batch or as a stream.

Layout:

* ``sources``   - declared-schema readers and writers (Parquet tables, CSV, JSON arrays, manifests)
* ``functions`` - column expressions and vectorised kernels (Keccak-256, uint256 hex words, amounts, call data)
* ``operators`` - DataFrame -> DataFrame building blocks (activity counts, scoring, allocation, Merkle, claims)
* ``plans``     - end-to-end jobs over a table folder, each a function of (spark, root)
* ``streaming`` - Structured Streaming jobs that keep claim audits, balances and counts current
"""

__version__ = "0.1.0"
