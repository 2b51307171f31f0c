"""PySpark event lake, catalog maintenance and sales analytics for a bookstore chain."""

__version__ = "0.1.0"
