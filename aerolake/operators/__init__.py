"""DataFrame-in, DataFrame-out operators over flights, lookups and the fact."""
