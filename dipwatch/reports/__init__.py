"""Reports on monitors, their thresholds and the monitored traffic."""
