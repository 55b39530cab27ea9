"""Current stock levels, and stock joined with sales, traffic and advertising data."""
