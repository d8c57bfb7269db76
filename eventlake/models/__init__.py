"""Statistical models for daily seasonality, forecasting, anomaly detection, prices and property types."""
