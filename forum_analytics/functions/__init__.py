"""Column-level helpers: calendar buckets, text cleaning, tokenising and keyword matching."""
