"""Data quality reports for raw input and its validation rules."""
