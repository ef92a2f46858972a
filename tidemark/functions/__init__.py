"""Column-expression helpers: JSON envelopes, text rendering, time, geometry."""
