"""DataFrame operators: tokenize, keyed sums, counts, sorts, sketches, user functions."""
