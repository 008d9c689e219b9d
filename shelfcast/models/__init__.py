"""Train, tune, persist and apply weekly demand models. All models predict ln(1 + units)."""
