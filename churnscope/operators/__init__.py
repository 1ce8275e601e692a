"""DataFrame -> DataFrame operators: cleaning, quality, segments, listings, dashboard, models."""
