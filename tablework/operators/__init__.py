"""Reusable distributed operators: keyed helpers, positions and running sums,
sampling, table layout, custom aggregates and hand-offs to external code."""
