"""Column expressions shared by the operators."""
from itemtrail.functions.vectors import cosine, dot, norm, unit

__all__ = [
    "cosine",
    "dot",
    "norm",
    "unit",
]
