"""Single-step extracts that run one stage of a dataset in isolation to trace a figure's origin."""
