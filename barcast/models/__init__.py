"""Forecasters: linear and penalised fits from sufficient statistics, MLlib trees,
grouped seasonal ARIMA fits, sequence regressors and stacking."""
