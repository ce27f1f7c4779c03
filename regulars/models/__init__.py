"""Forecasting, scoring and recommendation models trained on order history."""
