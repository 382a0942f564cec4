"""Data quality: import validation rules, checks that report violations, and drift detection."""
