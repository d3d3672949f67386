"""Property-market analyses, implemented as DataFrame transformations."""
