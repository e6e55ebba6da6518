"""Models trained on sales data: price indices, valuations, local price bounds, segments and forecasts."""
