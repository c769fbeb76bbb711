"""Plan shapes that stay balanced at scale and that the optimizer does not find by itself."""
