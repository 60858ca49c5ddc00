"""Baselines, forecasts and other models trained on the readings."""
