"""DataFrame transformations: cleaning, tagging and market statistics."""
