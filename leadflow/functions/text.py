"""Column expressions for cleaning and normalising text, email addresses, URLs and string arrays."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture a run of valid characters, then consume a run of invalid ones.
# Matching whole runs is faster than searching for rare invalid characters.
PRINTABLE_ASCII_PATTERN = r"([\x20-\x7E]*)[^\x20-\x7E]*"
_NON_CONTROL_PATTERN = r"(\P{Cc}*)\p{Cc}*"
_HOST_PATTERN = r"\A(?:https?://)?+(?:www\.)?+([^/?#:]*)"
# Require one @, no spaces and a dot inside the domain. Possessive quantifiers prevent backtracking.
_EMAIL_PATTERN = r"\A[^@ ]++@[^@ ][^@ .]*+\.[^@ ]++\z"
_URI_PATTERN = r"\A[A-Za-z]++://[^ ]++\z"


def clean(text: Column | str, keep_unicode: bool = False) -> Column:
    """Remove characters outside printable ASCII, or only control characters if ``keep_unicode`` is set."""
    return F.regexp_replace(
        text, _NON_CONTROL_PATTERN if keep_unicode else PRINTABLE_ASCII_PATTERN, "$1"
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Return false for null input."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def fold(text: Column | str) -> Column:
    """Normalise an email or name for comparison by trimming and lowercasing it. Return null if blank."""
    return F.lower(null_if_empty(F.trim(text)))


def normalize_string_set(texts: Column | str) -> Column:
    """Normalise, deduplicate and sort a string array. Return an empty array for null input."""
    normalized = F.array_compact(F.transform(texts, lambda text: fold(text)))
    return F.coalesce(F.sort_array(F.array_distinct(normalized)), F.array())


def join_sorted(texts: Column | str) -> Column:
    """Return the non-null array elements as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(texts), ",")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    (name, condition), *remaining = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def lookup_constant(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small mapping of constants or tuples of constants. Return null if not found."""
    literals = [
        F.lit(list(item) if isinstance(item, tuple) else item)
        for entry in mapping.items()
        for item in entry
    ]
    return F.try_element_at(F.create_map(*literals), key)


def host(url: Column | str) -> Column:
    """Extract the host from a URL or bare domain, dropping the scheme, port, path and ``www.``. Never raises."""
    return null_if_empty(F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenise the lowercased text into runs of at least ``min_length`` letters (a-z), preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[a-z]{{{min_length},}}"), 0)


def is_email(text: Column) -> Column:
    return text.rlike(_EMAIL_PATTERN)


def is_uri(text: Column) -> Column:
    return text.rlike(_URI_PATTERN)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text, for use as a compact join or grouping key."""
    return F.sha2(text, 256)


def to_format_pattern(template: str, num_values: int) -> str:
    """Build a ``format_string`` pattern, validating the ``%s`` placeholder count and escaping any other ``%``."""
    if template.count("%s") != num_values:
        raise ValueError(
            f"the template has {template.count('%s')} slots for {num_values} values"
        )
    return re.sub("%(?!s)", "%%", template)


def fill_template(template: str, *values: Column | str) -> Column:
    """Substitute values into the template's ``%s`` placeholders in order. Nulls render as ``null``."""
    return F.format_string(to_format_pattern(template, len(values)), *values)
