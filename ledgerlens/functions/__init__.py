"""Column functions: decode of broker records, the billing rules, money arithmetic, JSON encoders."""
