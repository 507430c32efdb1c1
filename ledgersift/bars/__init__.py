"""Moving averages, resampling and chart data for OHLCV (open/high/low/close/volume) bars."""
