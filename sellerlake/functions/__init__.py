"""Column expressions that carry the domain rules, built from Spark built-ins only."""
