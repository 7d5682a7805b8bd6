"""A Bronze, Silver and Gold warehouse for loyalty-card point-of-sale data, built on PySpark."""

__version__ = "0.1.0"
