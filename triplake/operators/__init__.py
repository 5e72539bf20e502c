"""DataFrame operators of the ride lake: deduplication, casting, the star split, merges, reports
and data-quality profiles. All are lazy transformations built from Spark's own expressions."""
