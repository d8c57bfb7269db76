"""DataFrame transformations for cleaning, reporting, time series analysis and data quality checks."""
