"""Forecasting, imputation and clustering models built on the published data."""
