"""Machine learning on traffic and analyst labels, to complement the fixed rules."""
