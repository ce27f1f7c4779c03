"""Column expressions for weeks, money, cuisine tags, name normalisation and JSON fields."""
