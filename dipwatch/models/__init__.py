"""Baselines and forecasts learned from historical data, as an alternative to manual thresholds."""
