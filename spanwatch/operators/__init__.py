"""DataFrame operators: keyed series, as-of joins, quantiles, top-k and models."""
