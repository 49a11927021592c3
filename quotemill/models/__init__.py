"""Forecasting and machine learning. Fitted models are DataFrames, stored like any other table."""
