"""DataFrame operators of the catalogue warehouse, one module per stage."""
