"""quarry: batch analytics on Spark DataFrames for text corpora, link graphs and meter curves.

Four jobs are built from small DataFrame-to-DataFrame operators:

* word counting and the inverted index over a corpus of text files,
* iterative link ranking over ragged adjacency files,
* daily phase-imbalance screening of electricity-meter current curves.

Sub-packages:

* ``sources``   reading and writing tables, text files and rank snapshots
* ``functions`` column expressions (tokenizers, curve statistics, time stamps)
* ``operators`` DataFrame operators (tokens, counts, graph rounds, curve pairing)
* ``plans``     end-to-end jobs and reports over a folder of tables
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
