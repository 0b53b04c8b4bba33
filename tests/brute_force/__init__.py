"""Brute-force reference implementations of every query with an exact result, sharing no code with the library.

Each function takes the tables as a :class:`Data` and yields the expected rows as tuples. Its
``@output_columns`` decorator declares the query's columns.
"""

from tests.brute_force import (
    agents,
    audits,
    calls,
    erasure,
    guests,
    leads,
    messages,
    sales,
    streams,
)
from tests.brute_force.terms import EXPECTED, Data

__all__ = [
    "EXPECTED",
    "Data",
    "agents",
    "audits",
    "calls",
    "erasure",
    "guests",
    "leads",
    "messages",
    "sales",
    "streams",
]
