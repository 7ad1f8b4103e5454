"""Models trained on trip data: tariffs, durations, demand, borough imputation and anomaly detection."""
