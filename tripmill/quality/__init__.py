"""Data quality checks: which rows the validation rules reject and why, and the issues they miss."""
