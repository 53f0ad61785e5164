"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance (one minus the similarity) is a metric. The join selects pivot documents, assigns
each document to the Voronoi region of its nearest pivot, replicates it to neighbouring regions that
the triangle inequality cannot rule out, and recurses into each region (``regions`` and ``metric``).

Pivots cannot separate unrelated documents, since nearly all of them are at distance 1 from each
other. The corpus is therefore first partitioned into islands, the connected components of the
candidate pair graph, and the recursion starts from those. No link (a pair that meets the similarity
threshold) can span two islands (``islands``).
"""

from tallyhouse.llm.jaccard.join import drop_near_duplicates, jaccard_groups

__all__ = ["drop_near_duplicates", "jaccard_groups"]
