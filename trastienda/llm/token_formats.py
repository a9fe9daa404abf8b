"""Synthetic tokens in well-known formats, as training data for formats missing from a corpus.

The tokens are random strings that follow publicly documented layouts, not valid credentials.
"""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

_BASE62 = ascii_letters + digits
_BASE64_URL = _BASE62 + "-_"
_BASE32 = ascii_uppercase + "234567"

# Each layout is a list of (literal prefix, number of random characters, alphabet) segments.
LAYOUTS = {
    "aws_session": [("ASIA", 16, _BASE32)],
    "github": [("gh", 1, "opsur"), ("_", 36, _BASE62)],
    "gitlab": [("glpat-", 20, _BASE64_URL)],
    "google_api": [("AIza", 35, _BASE64_URL)],
    "jwt": [
        ("eyJhbGciOi", 26, _BASE64_URL),
        (".eyJ", 48, _BASE64_URL),
        (".", 43, _BASE64_URL),
    ],
    "npm": [("npm_", 36, _BASE62)],
    "slack": [
        ("xox", 1, "bp"),
        ("-", 12, digits),
        ("-", 13, digits),
        ("-", 24, _BASE62),
    ],
    "stripe": [("sk_live_", 24, _BASE62)],
}


def generate_sample_tokens(count: int, seed: int = 0) -> dict[str, list[str]]:
    rng = Random(seed)

    def generate_token(layout: list[tuple[str, int, str]]) -> str:
        return "".join(
            prefix + "".join(rng.choices(alphabet, k=n))
            for prefix, n, alphabet in layout
        )

    return {
        name: [generate_token(layout) for _ in range(count)]
        for name, layout in LAYOUTS.items()
    }
