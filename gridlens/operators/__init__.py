"""DataFrame operators: preparation, rollups, profiling, ranking, scenarios, features, models and forecasts."""
