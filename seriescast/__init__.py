"""Weather logging, next-day forecasting and forecast scoring for any number of locations, on Spark."""
