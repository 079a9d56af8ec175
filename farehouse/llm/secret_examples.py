"""Synthetic labelled findings for training the secret filter until manually reviewed findings are available.

All credentials are fake: random characters in common provider formats.
"""

from __future__ import annotations

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.secret_candidates import COMMON_WORDS, find_candidates

_HEX = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# (prefix, alphabet, length) of provider keys that are recognisable without context.
_PROVIDER_KEY_FORMATS = [
    ("AKIA", _UPPER_ALPHANUMERIC, 16),
    ("ASIA", _UPPER_ALPHANUMERIC, 16),
    ("AIza", _URL_SAFE, 35),
    ("eyJh", _URL_SAFE, 120),
    ("gho_", _ALPHANUMERIC, 36),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
]
_SECRET_NAMES = """
    password passwd pwd db_password passphrase secret client_secret secret_key token auth_token access_token
    api_key apiKey access_key private_key credentials
""".split()
_DIGEST_NAMES = """
    commit revision sha sha256 md5 checksum digest hash etag integrity id uuid request_id cache_key
""".split()
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    '{}="{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
]
_SETTINGS_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "app/settings.py",
    "scripts/release.sh",
]
_BENIGN_PATHS = [
    "docs/usage.md",
    "README.md",
    "tests/test_client.py",
    "package-lock.json",
    "examples/demo.js",
]
_ONSETS = "b bl c ch d f g h k l ll m n nd nt p pf qu r rr s sch sh st t th tr tz v w wh z".split()
_VOWELS = "a e e i o u y ai au ea ei ie io ou".split()


def _random_string(rng: Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_word(rng: Random, length: int) -> str:
    """Generate a pronounceable pseudoword."""
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_VOWELS) for _ in range(length // 2 + 1)
    )[:length]


def _random_identifier(rng: Random, min_words: int) -> str:
    words = rng.choices(COMMON_WORDS, k=min_words + rng.randrange(3))
    case_fn = rng.choice([str.lower, str.lower, str.title, str.upper])
    return rng.choice(["_", "-", "/", "."] + [""] * (case_fn is str.title) * 4).join(
        map(case_fn, words)
    )


def _random_assignment_template(rng: Random, names: list[str]) -> str:
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(rng.choice(names), "{}")


def _generate_secret(rng: Random) -> tuple[str, str]:
    """Return a synthetic secret and the template to embed it in."""
    prefix, alphabet, length = rng.choice(_PROVIDER_KEY_FORMATS)
    # Oversample letter-only keys, which are rare and hard to classify.
    letters = "".join(filter(str.isalpha, alphabet))
    provider_key = prefix + _random_string(
        rng, rng.choice([alphabet, alphabet, letters]), length
    )
    generic_token = _random_string(
        rng,
        rng.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64]),
        *range(12, 66, 2),
    )
    password = _random_string(rng, _ALPHANUMERIC + "!#$%&*", *range(8, 24))
    human_password = f"{_random_word(rng, rng.randint(6, 10)).title()}{rng.randint(10, 9999)}{rng.choice(['', '!', '#'])}"
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
    example_weights = {
        (provider_key, "{}"): 6,
        (provider_key, _random_assignment_template(rng, _SECRET_NAMES)): 1,
        (generic_token, _random_assignment_template(rng, _SECRET_NAMES)): 7,
        (generic_token, "Authorization: Bearer {}"): 1,
        (
            rng.choice([password, human_password]),
            _random_assignment_template(rng, _SECRET_NAMES[:5]),
        ): 3,
        (
            rng.choice([password, human_password]),
            f"postgres://{_random_word(rng, 5)}:{{}}@db.example.com/main",
        ): 1,
        (
            "\n".join(
                _random_string(rng, _BASE64, 64) for _ in range(rng.randint(1, 4))
            ),
            pem_template,
        ): 1,
    }
    return rng.choices(list(example_weights), list(example_weights.values()))[0]


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    digest = rng.choice(
        [
            _random_string(rng, _HEX, 32, 40, 64),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )
    placeholder = rng.choice(["{}", "{}", "<{}>", "${{{}}}", "[{}]", "{}()"]).format(
        _random_identifier(rng, 1)
    )
    filler = rng.choice(
        [*(char * 40 for char in "x*0X-_"), string.digits * 4, string.ascii_lowercase]
    )
    case_fn = rng.choice([str.lower, str.lower, str.title, str.upper])
    example_weights = {
        (
            digest,
            rng.choice(
                [
                    "{}",
                    _random_assignment_template(rng, _DIGEST_NAMES),
                    _random_assignment_template(rng, _DIGEST_NAMES),
                ]
            ),
        ): 5,
        (
            _random_string(rng, _BASE64, 44, 88),
            rng.choice(["data:image/png;base64,{}", '"integrity": "{}"']),
        ): 1,
        (placeholder, _random_assignment_template(rng, _SECRET_NAMES)): 4,
        (placeholder, "postgres://user:{}@localhost/main"): 1,
        (
            filler[: rng.randint(8, 40)],
            rng.choice(["{}", _random_assignment_template(rng, _SECRET_NAMES)]),
        ): 2,
        (_random_identifier(rng, 4), "{}"): 3,
        (case_fn(_random_word(rng, rng.randint(20, 36))), "{}"): 4,
        (
            f"com/{rng.randint(1990, 2030)}/"
            + "-".join(_random_word(rng, 6) for _ in range(3)),
            "https://example.{}",
        ): 1,
        (_random_string(rng, string.digits, *range(20, 40)), "{}"): 1,
    }
    return rng.choices(list(example_weights), list(example_weights.values()))[0]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate about `count` labelled findings for `train_secret_filter`: half secrets, half hard negatives."""
    rng, findings = Random(seed), []
    for i in range(count):
        is_secret = i % 2 == 0
        value, template = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        context = [
            " ".join(
                _random_word(rng, rng.randint(4, 9)) for _ in range(rng.randrange(4))
            )
            for _ in range(2)
        ]
        before, after = f"{context[0]} {template} {context[1]}".split("{}")
        text = before + value + after
        likely_paths = _SETTINGS_PATHS if is_secret else _BENIGN_PATHS
        path = rng.choice(
            rng.choice([[""], [""], likely_paths, _SETTINGS_PATHS + _BENIGN_PATHS])
        )
        for start, end, _ in find_candidates(text):
            overlaps_value = start < len(before) + len(value) and end > len(before)
            findings.append(
                dict(
                    text=text,
                    path=path,
                    start=start,
                    end=end,
                    is_secret=is_secret and overlaps_value,
                )
            )
    return spark.createDataFrame(pa.Table.from_pylist(findings))
