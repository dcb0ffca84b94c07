"""Read inputs, publish outputs and persist tables between runs."""
