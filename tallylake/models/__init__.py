"""Small statistical models of billing history. Spark aggregates the data, and each model fits only a few parameters."""
