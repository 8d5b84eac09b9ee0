"""DataFrame operators and jobs for analysing archives of online discussion.

The library reads a raw archive of submissions and comments, extracts a
topical corpus, counts activity and keyword mentions, labels sentiment,
trains classifiers and relates community activity to an external price
series.  Every job is a lazy Spark plan; only writes, model fits and the
caller's actions run work.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
