"""Prediction, forecasting and segmentation models trained on ledger data."""
