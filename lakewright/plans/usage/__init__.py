"""Jobs that build and forecast usage time series for licensed features."""
