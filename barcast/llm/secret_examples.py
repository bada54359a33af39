"""Synthetic training data for the secret classifier. All values are generated from a seed; none is a real credential."""

import string
import uuid
from random import Random

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
SYLLABLES = "an ble cion de ein en er heit in ing la lich ment on que ra re sch st ta th tion ung ver".split()
PROSE_WORDS = (
    "the of and to in is was for that with value line set use from this are see".split()
)

# Each context is a (prefix, suffix) pair that surrounds a value.
CREDENTIAL_CONTEXTS = [
    ("password=", ""),
    ("passwd: ", ""),
    ('token = "', '"'),
    ("api_key: '", "'"),
    ('"client_secret": "', '",'),
    ("export ACCESS_KEY=", ""),
    ("Authorization: Bearer ", ""),
    ("postgres://app:", "@db.example.org/main"),
]
BENIGN_CONTEXTS = [
    ("commit ", ""),
    ("sha256: ", ""),
    ('checksum = "', '"'),
    ("request_id=", ""),
    ('"etag": "', '",'),
    ("md5 ", ""),
    ("image/png;base64,", '"'),
]
NEUTRAL_CONTEXTS = [
    ("name = ", ""),
    ("type: ", ""),
    ('"title": "', '",'),
    ("url=", ""),
    ("Note: ", ""),
]
EMPTY_CONTEXTS = [("", "")]

PLACEHOLDERS = (
    "changeme your_api_key_here example-token xxxxxxxxxxxxxxxx ******** ${DB_PASSWORD} os.environ.get getPassword "
    "REPLACE_WITH_YOUR_TOKEN placeholder redacted dummy_secret_value 00000000000000000000 self.password required"
).split()
PRIVATE_PEM_TYPES = [
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
]
PUBLIC_PEM_TYPES = ["CERTIFICATE", "CERTIFICATE REQUEST", "PUBLIC KEY", "PGP SIGNATURE"]
PRODUCTION_PATHS = [
    ".env",
    "config/production.yaml",
    "src/app/settings.py",
    "deploy/run.sh",
    "forum",
    "crawl",
    None,
]
SAMPLE_PATHS = [
    "tests/fixtures/login.json",
    "docs/example.md",
    "test/mock_client.py",
    "package-lock.json",
]


def generate_labelled_findings(count: int = 2000, seed: int = 0) -> list[dict]:
    """Generate rows with a `value`, the text `before` and `after` it, a `path`, and a `label` (true for secrets)."""
    rng = Random(seed)

    def generate_prose() -> str:
        return " ".join(rng.choices(PROSE_WORDS, k=6))

    rows = []
    for _ in range(count):
        is_secret = rng.random() < 0.4
        value, contexts, paths = rng.choice(
            _generate_secrets(rng) if is_secret else _generate_hard_negatives(rng)
        )
        prefix, suffix = rng.choice(contexts)
        context = {
            "before": f"{generate_prose()} {prefix}",
            "after": f"{suffix} {generate_prose()}",
            "path": rng.choice(paths),
        }
        rows.append({"value": value, **context, "label": is_secret})
    return rows


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_pem_block(rng: Random, pem_types: list[str]) -> str:
    pem_type = rng.choice(pem_types)
    lines = [
        _random_string(rng, ALPHANUMERIC + "+/", 64, 64)
        for _ in range(rng.randint(1, 8))
    ]
    return "\n".join(
        [f"-----BEGIN {pem_type}-----", *lines, f"-----END {pem_type}-----"]
    )


def _generate_secrets(rng: Random) -> list[tuple]:
    """Generate one value per secret type, with the contexts and paths in which it counts as a secret."""
    aws_key_id = "AKIA" + _random_string(
        rng, string.ascii_uppercase + rng.choice(["", "234567", string.digits]), 16, 16
    )
    vendor_token = rng.choice(
        ["ghp_", "sk_live_", "xoxb-", "AIza", "glpat-"]
    ) + _random_string(rng, ALPHANUMERIC, 20, 40)
    jwt = "eyJ" + ".".join(
        _random_string(rng, ALPHANUMERIC + "_-", 20, 90) for _ in range(3)
    )
    return [
        (
            _random_pem_block(rng, PRIVATE_PEM_TYPES),
            CREDENTIAL_CONTEXTS + EMPTY_CONTEXTS * 7,
            PRODUCTION_PATHS + SAMPLE_PATHS,
        ),
        (
            jwt,
            CREDENTIAL_CONTEXTS + EMPTY_CONTEXTS * 7,
            PRODUCTION_PATHS + SAMPLE_PATHS,
        ),
        (
            aws_key_id,
            CREDENTIAL_CONTEXTS + EMPTY_CONTEXTS * 7,
            PRODUCTION_PATHS + SAMPLE_PATHS,
        ),
        (
            vendor_token,
            CREDENTIAL_CONTEXTS + EMPTY_CONTEXTS * 7,
            PRODUCTION_PATHS + SAMPLE_PATHS,
        ),
        (_random_string(rng, HEX, 12, 24), CREDENTIAL_CONTEXTS, PRODUCTION_PATHS),
        (_random_string(rng, HEX, 24, 64), CREDENTIAL_CONTEXTS, PRODUCTION_PATHS),
        (
            _random_string(rng, ALPHANUMERIC + "+/", 24, 64),
            CREDENTIAL_CONTEXTS + EMPTY_CONTEXTS,
            PRODUCTION_PATHS,
        ),
        (
            _random_string(rng, ALPHANUMERIC + "!#%@", 8, 20),
            CREDENTIAL_CONTEXTS,
            PRODUCTION_PATHS,
        ),
        (
            _random_string(rng, string.ascii_lowercase + string.digits, 10, 32),
            CREDENTIAL_CONTEXTS,
            PRODUCTION_PATHS,
        ),
    ]


def _generate_hard_negatives(rng: Random) -> list[tuple]:
    """Generate benign values that the scanner matches, with the contexts and paths in which they are not secrets."""
    non_credential_contexts = BENIGN_CONTEXTS + NEUTRAL_CONTEXTS + EMPTY_CONTEXTS * 6
    paths = PRODUCTION_PATHS + SAMPLE_PATHS
    word = "".join(rng.choices(SYLLABLES, k=rng.randint(6, 12)))
    parts = rng.choices(PROSE_WORDS + SYLLABLES, k=rng.randint(5, 9))
    identifier = rng.choice(
        [
            "_".join(parts),
            "-".join(parts),
            "/".join(parts),
            "".join(map(str.title, parts)),
        ]
    )
    return [
        (
            rng.choice([word, word.title(), word.upper()]),
            NEUTRAL_CONTEXTS + EMPTY_CONTEXTS * 9,
            paths,
        ),
        (identifier, non_credential_contexts + CREDENTIAL_CONTEXTS, paths),
        (
            _random_pem_block(rng, PUBLIC_PEM_TYPES),
            non_credential_contexts + CREDENTIAL_CONTEXTS,
            paths,
        ),
        (rng.choice(PLACEHOLDERS), CREDENTIAL_CONTEXTS, paths),
        (
            rng.choice(["AKIA", "ghp_"]) + rng.choice(["EXAMPLE" * 3, "x" * 24]),
            CREDENTIAL_CONTEXTS + EMPTY_CONTEXTS,
            paths,
        ),
        (_random_string(rng, HEX, 20, 64), non_credential_contexts, paths),
        (str(uuid.UUID(int=rng.getrandbits(128))), non_credential_contexts, paths),
        (_random_string(rng, string.digits, 8, 30), non_credential_contexts, paths),
        (_random_string(rng, ALPHANUMERIC + "+/", 24, 400), BENIGN_CONTEXTS, paths),
        (_random_string(rng, ALPHANUMERIC, 8, 16), NEUTRAL_CONTEXTS, paths),
        (_random_string(rng, ALPHANUMERIC, 8, 40), CREDENTIAL_CONTEXTS, SAMPLE_PATHS),
    ]
