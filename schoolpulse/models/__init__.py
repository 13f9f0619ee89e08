"""ML counterparts of the rule-based logic: renewal, dropout, segments, forecasts and anomalies."""
