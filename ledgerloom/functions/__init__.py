"""Column expressions shared by the operators (exact rounding, time, images, payloads)."""
