"""Synthetic access tokens in widely used formats, for use as labelled training examples."""

import random
import string
from collections.abc import Iterator

_BASE62 = string.ascii_letters + string.digits

# Published token formats as (prefix, suffix length, suffix alphabet).
_TOKEN_FORMATS = {
    "aws-session": ("ASIA", 16, string.ascii_uppercase + "234567"),
    "github": ("ghp_", 36, _BASE62),
    "gitlab": ("glpat-", 20, _BASE62 + "_-"),
    "google": ("AIza", 35, _BASE62 + "_-"),
    "npm": ("npm_", 36, _BASE62),
    "stripe": ("sk_live_", 24, _BASE62),
}


def generate_synthetic_tokens(
    n_per_format: int = 300, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (label, token) pairs. The tokens are random and are not real credentials."""
    random_choices = random.Random(seed).choices
    for label, (prefix, length, alphabet) in _TOKEN_FORMATS.items():
        for _ in range(n_per_format):
            yield label, prefix + "".join(random_choices(alphabet, k=length))
