"""Report plans composed from the operators: master, watchlist, returns, forecast, overview."""
