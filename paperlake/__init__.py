"""paperlake: scholarly-literature analytics as Spark DataFrame jobs.

Raw records from a preprint server, a biomedical index and an open scholarly
graph are normalised, deduplicated and curated into works, authors, venues and
citations; on top of those the library computes PageRank, citation
communities, topic models and trends, rankings, corpus statistics and a
BM25 search index, all as DataFrame-in, DataFrame-out functions.
"""

__version__ = "0.1.0"
