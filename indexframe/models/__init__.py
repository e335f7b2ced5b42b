"""Statistical models of the archive: trends, seasonality, forecasts, weights, clusters and names."""
