"""The jobs: racing ingest and reports, queue and weather analysis, forecasts."""
