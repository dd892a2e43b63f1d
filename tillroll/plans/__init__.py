"""Query plans of the analytics pipeline, one module per domain."""
