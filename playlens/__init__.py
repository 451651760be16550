"""playlens: an implicit-feedback music recommender built on Spark DataFrames and pyspark.ml.

The library turns tables of (listener, track, play count) rows into an evaluated recommender:
profile and subset the plays, map string ids to dense integer labels from shared label tables,
reshape the counts (threshold or log), fit implicit-feedback ALS, produce top-k
recommendations, score them with ranking metrics and RMSE computed as DataFrame queries,
search a parameter grid with the results kept as a table, and explore the learned factors.

Sub-packages:

* ``sources``   reading and validating the input tables, writing tables and models
* ``functions`` column expressions (hash buckets, vector arithmetic, count transforms)
* ``operators`` DataFrame operators (labels, subsets, factor models, top-k, metrics, ...)
* ``plans``     whole jobs and the named queries built from the operators
* ``streaming`` the labeling and quarantine operators applied to newly arriving play files
"""

__version__ = "0.1.0"
