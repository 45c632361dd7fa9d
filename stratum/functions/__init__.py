"""Column expressions: string cleaning, money arithmetic and hash keys."""
