"""Scalar expressions: document fields, business dates and line measures."""
