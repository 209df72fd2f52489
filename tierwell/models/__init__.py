"""Models trained on historical data: per-trip price, duration and tipping, and hourly demand."""
