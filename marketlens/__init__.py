"""marketlens: a PySpark warehouse for e-commerce sales, customers and products.

Raw landing tables go through staging, cleaning, a wide sales fact and a
customer dimension with recency-frequency-monetary segments to five marts
that answer where the business makes money and which customers it may lose.
"""

from marketlens.settings import DEFAULT_SETTINGS, RunSettings

#: Stored tables of another version count as missing. Raise it when a rule changes.
__version__ = "0.3.0"

__all__ = ["RunSettings", "DEFAULT_SETTINGS"]
