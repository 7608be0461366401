"""DataFrame operators of the recommender.

* ``interactions`` - positive ratings, year split, column binding, previous item, transitions.
* ``graph``        - edge counts, adjacency maps, in-weight, popularity, pruning, start pool,
  transition bounds, dead ends.
* ``ordered``      - skew-proof ordered scans: previous row per key, prefix sums, dense ids.
* ``sampling``     - weighted draws and walk starts.
* ``walks``        - weighted random walks.
* ``holdout``      - held-out edges, negative pairs, validation pairs.
* ``vectors``      - unit scaling and pair lookups; ``evaluation`` - AUC and null rate.
* ``neighbors``    - exact and inverted-file neighbour search.
* ``embedding``    - vocabulary, window pairs, noise distribution, training windows;
  ``skipgram``     - negative-sampling training.
* ``recommend``    - lookup answers from neighbour lists.
"""
