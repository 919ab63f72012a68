"""Synthetic labelled findings to bootstrap secret detection for teams with no reviewed findings of their own.

Every value is randomly generated in a common format. None is, or ever was, a real credential.
"""

from __future__ import annotations

import base64
import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flockwise.llm.kernels.secret_patterns import (
    CANDIDATES,
    extract_finding,
    find_matches,
)
from flockwise.plans.bounded import create_small_dataframe

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented access token prefixes.
_TOKEN_PREFIXES = (
    "",
    "",
    "",
    "",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
)
# Config keys that hold secrets, followed by keys that hold non-secret opaque values.
_SECRET_NAMES = (
    "access_key",
    "api_key",
    "auth",
    "client_secret",
    "credential",
    "db_pass",
    "passphrase",
    "password",
    "private_key",
    "pwd",
    "secret_key",
    "signing_key",
    "token",
)
_PLAIN_NAMES = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "id",
    "md5",
    "order",
    "request_id",
    "sha256",
    "uuid",
)
_PLAIN_KEYS = ("cache_key", "foreign_key", "key", "primary key", "sort_key")
_ASSIGNMENTS = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "{}='{}'",
    "{} => '{}'",
    "the {} is {}",
)
# Placeholders that documentation uses instead of real secrets.
_PLACEHOLDERS = (
    "********",
    "${PASSWORD}",
    "$API_TOKEN",
    "REDACTED",
    "YOUR_API_KEY_HERE",
    "[SECRET]",
    "changeme",
    "config.token",
    "example",
    "expired",
    "getpass()",
    "invalid",
    "os.environ[",
    "password",
    "required",
    "undefined",
    "xxxxxxxxxxxxxxxxxxxx",
    "your-token-here",
    "{{secret}}",
)
_SYLLABLES = (
    "a",
    "al",
    "an",
    "ber",
    "ble",
    "ch",
    "com",
    "con",
    "de",
    "der",
    "ed",
    "en",
    "er",
    "es",
    "ex",
    "fig",
    "ge",
    "i",
    "in",
    "ing",
    "ist",
    "ke",
    "la",
    "li",
    "ly",
    "ma",
    "ment",
    "ne",
    "o",
    "on",
    "or",
    "ou",
    "pro",
    "que",
    "ra",
    "re",
    "sch",
    "st",
    "ta",
    "ter",
    "th",
    "tion",
    "u",
    "un",
    "ver",
    "wa",
)


def starter_findings(
    spark: SparkSession, n_lines: int = 8_000, seed: int = 0
) -> DataFrame:
    """Return candidate findings from ``n_lines`` synthetic lines, labelled by overlap with the injected secret."""
    generator = _LineGenerator(seed)
    examples = [
        generator.with_secret() if index % 3 == 0 else generator.without_secret()
        for index in range(n_lines)
    ]
    rows = []
    for index, text, span in find_matches(
        pa.array([text for text, _ in examples]), CANDIDATES
    ):
        secret = examples[index][1]
        start = text.rfind(secret)
        is_secret = max(span.start, start) < min(span.end, start + len(secret))
        rows.append({**extract_finding(text, span)._asdict(), "is_secret": is_secret})
    return create_small_dataframe(spark, rows, FINDINGS_SCHEMA)


class _LineGenerator(random.Random):
    """Generates random ``(text, secret)`` pairs, where ``secret`` is an empty string for negative examples."""

    def with_secret(self) -> tuple[str, str]:
        token = self._token()
        password = self._password()
        digest = self._digest()
        credential = self.choice(
            [token, token, password, password, digest, self._uuid()]
        )
        snippet, secret = self.choice(
            [
                (self._assignment(_SECRET_NAMES, credential), credential),
                (self._assignment(_SECRET_NAMES, credential), credential),
                (f"Authorization: {self.choice(['Bearer', 'Basic'])} {token}", token),
                (self._login(password), password),
                (token, token),
            ]
        )
        return self._in_prose(snippet), secret

    def without_secret(self) -> tuple[str, str]:
        words = [self._word() for _ in range(self.randint(3, 6))]
        name = self.choice(
            [
                "_".join(words),
                "-".join(words),
                "_".join(words).upper(),
                "".join(map(str.title, words)),
            ]
        )
        number = self._chars(string.digits, 16, 20)
        placeholder = self.choice(_PLACEHOLDERS)
        # Random letters simulate words from languages that the syllable list does not cover.
        letters = self.choice(
            [self._word(7, 12), self._chars(string.ascii_lowercase, 16, 24)]
        )
        long_word = self.choice([str.lower, str.lower, str.title, str.upper])(letters)
        snippets = [
            self._assignment(
                _PLAIN_NAMES, self.choice([self._digest(), self._uuid(), number])
            ),
            self._assignment(_PLAIN_KEYS, self.choice([name, "_".join(words[:2])])),
            self._assignment(_SECRET_NAMES, placeholder),
            self.choice(
                [
                    self._login(placeholder),
                    self.choice("-_=x") * self.randint(16, 60),
                    self._uuid(),
                ]
            ),
            f"https://{words[0]}.example.com/{'/'.join(words[1:])}/{self.randint(1, 2030)}",
            self.choice([name, f"{name}{self.randint(1, 2030)}"]),
            number,
            long_word,
            long_word,
            long_word,
        ]
        return self._in_prose(self.choice(snippets)), ""

    def _assignment(self, names: tuple[str, ...], value: str) -> str:
        return self.choice(_ASSIGNMENTS).format(
            self.choice([str.lower, str.upper])(self.choice(names)), value
        )

    def _login(self, password: str) -> str:
        scheme = self.choice(["amqp", "https", "mysql", "postgres", "redis"])
        return f"{scheme}://{self._word()}:{password}@{self._word()}.example.com"

    def _token(self) -> str:
        encoded = base64.b64encode(self.randbytes(self.randint(15, 48))).decode()
        alphabet = self.choice([_ALPHANUMERIC, _ALPHANUMERIC + "_-"])
        prefixed = self.choice(_TOKEN_PREFIXES) + self._chars(alphabet, 20, 48)
        aws_key_id = "ASIA" + self._chars(
            string.ascii_uppercase + string.digits, 16, 16
        )
        return self.choices([encoded, prefixed, aws_key_id], [3, 8, 1])[0]

    def _password(self) -> str:
        memorable = f"{self._word(2, 4).title()}{self.randint(10, 9999)}{self.choice(['', '!', '#', '$'])}"
        return self.choice([self._chars(_ALPHANUMERIC + "!#$%&*", 8, 20), memorable])

    def _digest(self) -> str:
        return self.choice([str.lower, str.upper])(
            self.randbytes(self.choice([8, 16, 20, 32])).hex()
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(bytes=self.randbytes(16), version=4))

    def _chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _word(self, min_syllables: int = 1, max_syllables: int = 3) -> str:
        return "".join(
            self.choices(_SYLLABLES, k=self.randint(min_syllables, max_syllables))
        )

    def _in_prose(self, snippet: str) -> str:
        separators = self.choice(
            [
                [" "],
                [" ", " ", " ", ", ", ".\n", "é "],
                [f"{mark * 2} " for mark in "!#$%&*|"],
                ["\n"],
            ]
        )
        apply_case = self.choice([str.lower, str.lower, str.capitalize, str.upper])
        before = "".join(
            self._word() + self.choice(separators)
            for _ in range(self.choice([0, 2, 6, 6, 6]))
        )
        after = "".join(
            self.choice(separators).lstrip("é") + self._word()
            for _ in range(self.choice([0, 3, 3, 3]))
        )
        return apply_case(before) + snippet + apply_case(after)
