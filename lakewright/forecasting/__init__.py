"""Distributed time series forecasting. Jobs take packed series: key columns, ``last_ds`` and a ``values`` array."""
