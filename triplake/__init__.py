"""triplake: a Spark-native lake for monthly taxi and for-hire ride records.

Layers: ``sources`` (monthly files, the catalog-registered lake), ``functions`` (keys, decoding,
calendar parts, formatting), ``operators`` (dedup, casting, star split, merges, reports, profiles),
``plans`` (landing, the stored pipeline, named jobs) and ``streaming`` (continuous refinement).
"""

__version__ = "0.1.0"
