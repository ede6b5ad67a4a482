"""ratingflow: a PySpark engine for preparing movie-rating data and predicting ratings.

The package turns block-structured rating files into typed tables, builds a
training set and a held-out probe that share no (movie, user) pair, trains
and stores alternating-least-squares factor models, scores pairs, measures
RMSE and rounded accuracy, and picks a model rank.  Every step is a function
over DataFrames so the same code runs on a laptop or a cluster.

Subpackages:

- ``functions``: column expressions (trimming, strict parsing, id extraction).
- ``sources``: readers and writers (line tables, flattened text, model store).
- ``operators``: table-to-table steps (block fill, labelling, scoring, reports).
- ``plans``: whole jobs (preparation, training, rank selection).
- ``streaming``: restartable stream ingest of movie-file lines.
"""

__version__ = "0.1.0"
