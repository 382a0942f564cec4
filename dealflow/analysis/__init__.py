"""Analyses beyond the standard reports: deal- and account-level detail, history, growth and forecasts."""
