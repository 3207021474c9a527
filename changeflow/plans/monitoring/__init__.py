"""Change feed metrics, forecasts and alerts."""
