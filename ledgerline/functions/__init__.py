"""Column expressions shared by the plans: exact rounding, text, time and JSON helpers."""
