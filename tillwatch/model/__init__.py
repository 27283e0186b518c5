"""The anomaly detector: a feature scaler, an isolation forest and an alert threshold."""
