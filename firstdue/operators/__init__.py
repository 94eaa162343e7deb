"""DataFrame transformations for the screening pipeline, and the generic operators they use."""
