"""Top-k vector search: find the highest-scoring items for every row of a query table.

``index``        exact search for short queries, pruning shards that cannot improve the results
``dense``        dot product and cosine upper bounds for exact search over factor vectors
``text``         exact search over TF-IDF vectors, including taste profile queries
``sweep``        streaming shard scans for those long queries
``approximate``  approximate search that trades a measured loss of recall for less computation
``neighbours``   item-to-item nearest neighbour search
``shards``       partitioning an item table into shards and joining them with the queries
``scorers``      per-task scoring of a query batch against one shard

Scoring is task-local: only vectors and top-k lists are shuffled, never query-item pairs.
"""
