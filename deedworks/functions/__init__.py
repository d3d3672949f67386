"""Column expressions for dates, postcodes, addresses, grid cells and distributions."""
