"""Jobs of the warehouse, each a composition of DataFrame transformations."""
