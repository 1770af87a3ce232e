"""Forecast models: per-location random forests, a global random forest, and a seasonal curve."""
