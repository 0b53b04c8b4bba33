"""Detect and redact credentials using a high-recall regex and a random forest that filters out false positives.

Features include the candidate's length, character class transitions, dictionary coverage, the document path and the
surrounding words. The scan is a single expression per row that runs entirely in the JVM, so there is no shuffle and
candidate values never leave their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.documents import with_struct_fields
from leadflow.llm.expressions import let, exclusive_prefix_sums
from leadflow.llm.random_forest import RandomForest

# Suffixes of credential names, and keywords that precede non-secret random-looking values.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
DIGEST_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "revision",
    "sha1",
    "sha256",
    "uuid",
)
# Keywords that indicate sample content (in paths and comments) and configuration files (in paths).
SAMPLE_WORDS = (
    "demo",
    "doc",
    "docs",
    "dummy",
    "example",
    "examples",
    "fixtures",
    "mock",
    "readme",
    "sample",
    "test",
    "tests",
)
SETTINGS_WORDS = (
    "cfg",
    "conf",
    "config",
    "credentials",
    "deploy",
    "env",
    "ini",
    "prod",
    "properties",
    "settings",
    "yaml",
    "yml",
)
# Words commonly used in identifiers and placeholders.
DICTIONARY = """
    access account admin api application auth bearer build cache change client code config connection context
    create current data default dummy enter env environ error example factory false file from get handler hash header
    here hidden host index input insert key list load local login manager me message my name new none null object
    option pass password path placeholder private provider public read redacted replace request required response
    result sample secret self server service session set settings string test the this todo token true type
    undefined update user value word your
""".split()

_ASSIGNMENT_PATTERN = r"(?:=>|:=|[:=])"
_CREDENTIAL_NAME_PATTERN = f"(?i:{'|'.join(CREDENTIAL_WORDS)})"
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{20,}+={0,2})"
)
# Match the prefix between a setting name or URL scheme and the value. Its length is unbounded, which rules out a
# lookbehind. If the previous candidate (e.g. a long name) overlaps the prefix, matching resumes where it ended (\G).
_SETTING_PREFIX_PATTERN = (
    rf"""(?:(?<=[A-Za-z])(?=["']?\h*+[:=])(?<={_CREDENTIAL_NAME_PATTERN})["']?\h*+{_ASSIGNMENT_PATTERN}"""
    rf"""|\G(?<=(?:{_CREDENTIAL_NAME_PATTERN}|\h){_ASSIGNMENT_PATTERN}|\h)>?)\h*+["']?"""
)
_URL_PREFIX_PATTERN = (
    rf"(?:(?<=://)|\G(?<=[\w-]))(?:(?!{_LONG_TOKEN_PATTERN})[\w.-])*+:"
)
# Each match is an optional prefix followed by the value. The two prefixes are the only capture groups.
CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w\s+/=\\:,]++|\b-\b)*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        rf"""({_SETTING_PREFIX_PATTERN})[^\s"'`,;=>][^\s"'`,;]{{5,}}+""",
        rf"({_URL_PREFIX_PATTERN})[^\s@/]{{6,200}}+(?=@)",
        _LONG_TOKEN_PATTERN,
    )
)
CONTEXT_CHARS = 40
REDACTION = "[SECRET]"

_UPPER = "[A-Z]"
_LOWER = "[a-z]"
_DIGIT = "[0-9]"
_OTHER = "[^A-Za-z0-9]"
_VOWEL = "(?i:[aeiouy])"
_CONSONANT = "(?i:[b-df-hj-np-tv-xz])"
_TRANSITIONS = (
    (_LOWER, _LOWER),
    (_UPPER, _UPPER),
    (_DIGIT, _DIGIT),
    (_LOWER, _UPPER),
    ("[A-Za-z]", _DIGIT),
    (_DIGIT, "[A-Za-z]"),
    (".", _OTHER),
    (_CONSONANT, _VOWEL),
    (_CONSONANT, _CONSONANT),
    (".", "(?i:[jkqvwxz])"),
    ("[0-9A-Fa-f]", "[0-9A-Fa-f]"),
    ("(.)", r"\1"),
)
# Prefixes of well-known key and token formats.
_KNOWN_KEY_PREFIX_PATTERN = (
    r"^(?:AKIA|ASIA|AIza|eyJ|gh[oprsu]_|glpat-|[rs]k_live_|xox[abp]-|-----BEGIN)"
)


def fit_secret_forest(findings: DataFrame, max_findings: int = 50_000) -> RandomForest:
    """Train on reviewed findings with a ``value``, its ``before`` and ``after`` context, a ``path`` and ``is_secret``.

    Samples up to ``max_findings`` distinct rows by hash. Rows with a null value or label are dropped.
    """
    input_cols = ["value", "before", "after", "path"]
    valid_df = (
        findings.select(*input_cols, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64(*valid_df.columns)).limit(max_findings)
    features = _features(*map(F.col, input_cols)).alias("features")
    return RandomForest.fit(
        sample_df.select(features, F.col("is_secret").cast("double").alias("label"))
    )


def scan_secrets(
    documents: DataFrame,
    forest: RandomForest,
    path: Column | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full ``text``, replace each secret with ``[SECRET]``, and add ``n_candidates`` and ``secrets`` columns.

    A candidate is a secret if its ``score``, the fraction of trees voting for it, is at least ``threshold``. Each
    entry in ``secrets`` has the zero-based ``start`` in the original text, the ``length`` in characters and the
    ``score``, but never the value. ``path`` is the document's source, such as a file name or URL.

    Null texts stay null and have no candidates; a null path is treated as empty. Rows are scanned independently, so
    duplicate rows and null ids need no special handling. Existing columns with an output name are overwritten.
    """
    text, path = F.coalesce(F.col("text"), F.lit("")), (
        F.lit("") if path is None else path
    )

    def score_and_redact(values: Column, gaps: Column) -> Column:
        def score_candidate(value: Column, idx: Column) -> Column:
            # Collapse whitespace so alignment padding cannot push a setting's name out of the context window.
            normalized_gap = F.regexp_replace(gaps[idx], r"\h+", " ")
            before = F.right(normalized_gap, F.lit(CONTEXT_CHARS))
            after = F.left(gaps[idx + 1], F.lit(CONTEXT_CHARS))
            return forest.votes(_features(value, before, after, path))

        return let(
            F.transform(values, score_candidate),
            lambda scores: build_result(values, gaps, scores),
        )

    def build_result(values: Column, gaps: Column, scores: Column) -> Column:
        def build_span(offset: Column, idx: Column) -> Column:
            start = offset + F.length(gaps[idx])
            length = F.length(values[idx]).cast("long")
            return F.struct(
                start.alias("start"), length.alias("length"), scores[idx].alias("score")
            )

        def redact_segment(gap: Column, idx: Column) -> Column:
            return F.concat_ws(
                "",
                gap,
                F.when(F.get(scores, idx) >= threshold, REDACTION).otherwise(
                    F.get(values, idx)
                ),
            )

        spans = F.transform(
            exclusive_prefix_sums(
                F.transform(
                    values, lambda value, idx: F.length(gaps[idx]) + F.length(value)
                )
            ),
            build_span,
        )
        return F.struct(
            F.when(
                F.col("text").isNotNull(),
                F.concat_ws("", F.transform(gaps, redact_segment)),
            ).alias("text"),
            F.size(values).cast("long").alias("n_candidates"),
            F.filter(spans, lambda span: span["score"] >= threshold).alias("secrets"),
        )

    def scan_text(unmatched: Column) -> Column:
        def extract_matches(group: int) -> Column:
            return F.when(
                F.size(unmatched) > 1,
                F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), group),
            ).otherwise(F.array())

        def process_matches(prefixes: Column) -> Column:
            values = F.zip_with(
                extract_matches(0),
                prefixes,
                lambda match, prefix: F.substr(match, F.length(prefix) + 1),
            )
            return let(
                values,
                lambda candidates: let(
                    _concat_elementwise(unmatched, prefixes),
                    lambda gaps: score_and_redact(candidates, gaps),
                ),
            )

        return let(
            _concat_elementwise(extract_matches(1), extract_matches(2)), process_matches
        )

    return with_struct_fields(
        documents, let(F.split(text, CANDIDATE_PATTERN), scan_text)
    )


def _concat_elementwise(texts: Column, suffixes: Column) -> Column:
    return F.zip_with(
        texts, suffixes, lambda text, suffix: F.concat_ws("", text, suffix)
    )


def _features(value: Column, before: Column, after: Column, path: Column) -> Column:
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = [
        length,
        *(
            F.regexp_count(value, F.lit(f"{first}(?={second})")) / length
            for first, second in _TRANSITIONS
        ),
        value.rlike(_KNOWN_KEY_PREFIX_PATTERN),
        value.rlike(r"^[$<%{\[(]|[>})\]]$"),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        path.rlike(_build_word_pattern(SAMPLE_WORDS)),
        path.rlike(_build_word_pattern(SETTINGS_WORDS)),
        before.rlike(rf"(?i)(?:{'|'.join(CREDENTIAL_WORDS)})(?:_id| is)?\W*$"),
        before.rlike(rf"{_build_word_pattern(DIGEST_WORDS)}\W*$"),
        before.rlike(r"://[\w.-]*:$"),
        before.rlike(rf"""{_ASSIGNMENT_PATTERN}\h*["']?$"""),
        F.concat_ws(" ", before, after).rlike(_build_word_pattern(SAMPLE_WORDS)),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def _build_word_pattern(words: tuple[str, ...]) -> str:
    return f"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])"
