"""PySpark order and customer analytics for a shop that sells travel data packages."""

__version__ = "0.1.0"
