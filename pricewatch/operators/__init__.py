"""DataFrame operators of the price-model lifecycle."""
