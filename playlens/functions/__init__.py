"""Column expressions shared by the operators (all JVM-side built-ins, no Python UDFs)."""
from playlens.functions.vectors import constant_vector, dot, norm, project, to_double_array

__all__ = [
    "constant_vector",
    "dot",
    "norm",
    "project",
    "to_double_array",
]
