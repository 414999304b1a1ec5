"""Test helpers: result comparison, edge-case inputs, and pure-Python reference implementations."""
