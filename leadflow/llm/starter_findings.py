"""Synthetic labelled findings for training the secret scanner until a team has its own reviewed findings.

All findings are generated by the rules below: random values in published credential formats, and common false
positives of secret scanners. None is or ever was a real credential.
"""

from __future__ import annotations

import random
import string
import uuid
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.secret_scan import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    DIGEST_WORDS,
    CONTEXT_CHARS,
)

_HEX = "0123456789abcdef"
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
# Keys identifiable by format alone, as (prefix, alphabet, length after the prefix).
_PROVIDER_KEY_FORMATS = (
    ("AKIA", _UPPERCASE_ALPHANUMERIC, 16),
    ("ASIA", _UPPERCASE_ALPHANUMERIC, 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62 + "_-", 20),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 50),
    ("eyJ", _BASE62 + "_-.", 150),
    ("-----BEGIN PRIVATE KEY-----\n", _BASE62 + "+/\n", 400),
)
_SETTINGS_PATHS = (".env", "config/app.yml", "deploy/prod.properties", "settings.py")
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "examples/client.js",
    "tests/test_login.py",
)
_OTHER_PATHS = (
    "",
    "",
    "forum",
    "notes.txt",
    "src/main.go",
    "https://blog.invalid/post",
)


class Finding(NamedTuple):
    before: str
    value: str
    after: str
    path: str
    is_secret: bool


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate training data for ``fit_secret_forest``. About 40% of the findings are labelled as secrets."""
    generator = _FindingGenerator(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding()._asdict() for _ in range(count)])
    )


class _FindingGenerator(random.Random):
    def finding(self) -> Finding:
        make_context, make_value, likely_paths, is_secret = self.choice(
            (
                (self._anywhere, self._issued_key, _SETTINGS_PATHS, True),
                (self._as_credential, self._random_value, _SETTINGS_PATHS, True),
                (self._as_credential, self._digest, _SETTINGS_PATHS, True),
                (self._as_credential, self._chosen_password, _SETTINGS_PATHS, True),
                (self._as_credential, self._placeholder, _SAMPLE_PATHS, False),
                (self._anywhere, self._identifier, _SAMPLE_PATHS, False),
                (self._as_digest, self._digest, _SAMPLE_PATHS, False),
                (self._in_prose, self._digest, _SAMPLE_PATHS, False),
                (self._in_prose, self._long_word, _SAMPLE_PATHS, False),
                (self._anywhere, self._filler, _SAMPLE_PATHS, False),
            )
        )
        prefix, suffix = make_context()
        before = f"{self._prose()} {prefix}"
        after = f"{suffix} {self._prose()}"
        path = self.choice(
            likely_paths + _OTHER_PATHS * 2 + _SETTINGS_PATHS + _SAMPLE_PATHS
        )
        return Finding(
            before[-CONTEXT_CHARS:],
            make_value(),
            after[:CONTEXT_CHARS],
            path,
            is_secret,
        )

    def _in_prose(self) -> tuple[str, str]:
        return "", self.choice(("", ",", "."))

    def _assigned(self, name: str) -> tuple[str, str]:
        quote = self.choice(("", '"', "'"))
        return self._cased(name) + self.choice(("=", " = ", ": ")) + quote, quote

    def _as_credential(self) -> tuple[str, str]:
        name = self.choice(("", "", "api_", "db_", "access_")) + self.choice(
            CREDENTIAL_WORDS
        )
        other_contexts = (
            ("Authorization: Bearer ", ""),
            (f"postgres://{self._word()}:", "@db.invalid"),
            (f"{name} is ", ""),
        )
        return (
            self._assigned(name) if self.random() < 0.7 else self.choice(other_contexts)
        )

    def _as_digest(self) -> tuple[str, str]:
        name = self.choice(DIGEST_WORDS)
        return self.choice((self._assigned(name), (f"{name} ", "")))

    def _anywhere(self) -> tuple[str, str]:
        return self.choice(
            (self._in_prose, self._in_prose, self._as_credential, self._as_digest)
        )()

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _cased(self, text: str) -> str:
        return self.choice((text, text, text.upper(), text.capitalize()))

    def _word(self, max_syllables: int = 3, min_syllables: int = 1) -> str:
        count = self.randint(min_syllables, max_syllables)
        return "".join(
            self._drawn("bcdfghhkllmnnprrssttvwz", self.randint(1, 3))
            + self.choice("aeeiou")
            for _ in range(count)
        )

    def _prose(self) -> str:
        return (
            " ".join(
                self.choice(DICTIONARY) if self.random() < 0.05 else self._word()
                for _ in range(8)
            )
            + " and"
        )

    def _issued_key(self) -> str:
        prefix, alphabet, length = self.choice(_PROVIDER_KEY_FORMATS)
        return prefix + self._drawn(alphabet, length)

    def _random_value(self) -> str:
        alphabet = self.choice(
            (
                _HEX,
                _HEX.upper(),
                _UPPERCASE_ALPHANUMERIC,
                _BASE62,
                _BASE62 + "+/",
                _BASE62 + "!#$%&*.?_-",
            )
        )
        return self._drawn(alphabet, self.randint(10, 64))

    def _digest(self) -> str:
        hex_digest = self._cased(self._drawn(_HEX, self.choice((24, 32, 40, 64))))
        return self.choice(
            (hex_digest, hex_digest, str(uuid.UUID(int=self.getrandbits(128))))
        )

    def _chosen_password(self) -> str:
        return f"{self._cased(self._word(4, 2))}{self.randint(1, 9999)}{self._drawn('!#$*', self.randint(0, 2))}"

    def _identifier(self) -> str:
        words = self.choices(DICTIONARY, k=self.randint(1, 6))
        return self.choice(
            (
                self._cased(self.choice("_-/.").join(words)),
                "".join(map(str.capitalize, words)),
            )
        )

    def _placeholder(self) -> str:
        return self.choice(
            ("{}", "<{}>", "${{{}}}", "${}", "{{{{{}}}}}", "[{}]", "{}()", "%({})s")
        ).format(self._identifier())

    def _long_word(self) -> str:
        parts = [
            self._word() if self.random() < 0.85 else str(self.randint(1, 2030))
            for _ in range(self.randint(4, 8))
        ]
        number = self._drawn(string.digits, self.randint(20, 30))
        return self.choice(
            (
                self._cased(self._word(12, 7)),
                self._cased(self._word(9, 6)),
                self.choice("-/_").join(parts),
                number,
            )
        )

    def _filler(self) -> str:
        return self.choice(("", "", "AKIA", "ghp_", "sk_live_")) + self.choice(
            "xX0*-_"
        ) * self.randint(8, 40)
