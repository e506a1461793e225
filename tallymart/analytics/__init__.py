"""Dashboard, customer and finance reports over the order models."""
