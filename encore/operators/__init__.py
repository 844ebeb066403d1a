"""Composable DataFrame operators: cleaning, quality checks, sessions, rankings,
daily series, sketches and forecasting."""
