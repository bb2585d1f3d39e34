"""Column expressions: parsing, exact rounding and baserunning rules."""
