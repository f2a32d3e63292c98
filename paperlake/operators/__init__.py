"""DataFrame-in, DataFrame-out operators of the scholarly analytics library."""
