"""Models trained on order history for risk, forecasts, recommendations, segments and outliers."""
