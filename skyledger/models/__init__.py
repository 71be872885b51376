"""Predictions, forecasts and scores learned from the booking history."""
