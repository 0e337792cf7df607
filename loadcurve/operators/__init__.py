"""DataFrame operators: cleaning, quality, rollups, growth, forecasts, fetch audits."""
