"""Generic DataFrame operators, independent of request and weather data: ranking, metrics, models and clustering."""
