"""Forecasting, recommendation and segmentation models, evaluated on held-out data."""
