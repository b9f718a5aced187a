"""Forecasting and backtesting over a table of many time series."""
