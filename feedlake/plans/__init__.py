"""Batch jobs. Each connects sources, operators and sinks, and is safe to rerun if interrupted."""
