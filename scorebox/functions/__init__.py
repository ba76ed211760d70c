"""Column expressions for cricket scoring rules, standard measures and exact rounding."""
