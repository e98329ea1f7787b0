"""Forecasting, segmentation, prediction and scoring models trained on transactions."""
