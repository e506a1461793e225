"""Address cleaning and customer account matching."""
