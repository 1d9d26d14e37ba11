"""Models fitted on camera history: forecasts, deadlines, clustering and anomaly detection."""
