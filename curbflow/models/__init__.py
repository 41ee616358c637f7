"""Models trained on stored trips: tariff, trip duration, tipping, demand and anomaly detection."""
