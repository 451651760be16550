"""DataFrame operators: each takes and returns DataFrames and leaves physical choices to Spark.

Modules: ``indexing`` (label tables), ``joins`` (size-checked and skew-salted lookups),
``profile`` (data checks), ``subset`` (tails and samples), ``counts`` (count reshaping),
``factors`` (ALS), ``topk`` (popularity and exact block top-k), ``ranking`` (ranking metrics),
``regression`` (RMSE), ``hits`` (hits and dense ranks), ``bias`` (error analysis by attribute),
``explore`` (tags and 2-D maps of factors), ``cold_start`` (features to factors).
"""
