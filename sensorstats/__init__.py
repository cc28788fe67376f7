"""sensorstats: Spark analytics for hourly air-quality readings from station networks."""

__version__ = "0.1.0"
