"""Wiring of operators into study nodes, the end-to-end build and named jobs."""
