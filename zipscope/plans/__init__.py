"""Jobs assembled from the operators: single market, watchlist and national runs."""
