"""Composed jobs: cleaning, reports, the monthly load and forecasting."""
