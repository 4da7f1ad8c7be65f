"""Predictions and plans from models trained on the input tables."""
