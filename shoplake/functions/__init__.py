"""Scalar and aggregate column expressions (see ``columns``)."""
