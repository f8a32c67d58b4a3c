"""Synthetic training data for the secret tagger. Corpora have no labelled secrets, so random ones are injected.

Values are randomly generated in well-known formats. Hard negatives that resemble secrets are injected the same way.
"""

import string
from collections.abc import Callable, Sequence
from random import Random

_HEX_CHARS = string.digits + "abcdef"
_ALPHANUMERIC_CHARS = string.ascii_letters + string.digits
_URL_SAFE_CHARS = _ALPHANUMERIC_CHARS + "-_"

# Variable names and templates that provide the context for secret and non-secret values.
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "auth",
    "credentials",
    "client_secret",
    "access_token",
    "private_key",
    "secret_key",
    "access_key",
    "db_password",
    "x-api-key",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "version",
    "id",
    "path",
    "file",
    "date",
    "model",
    "color",
    "request_id",
    "email",
    "encoding",
    "type",
    "url",
    "class",
    "timeout",
    "order",
    "phone",
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name} = {value}",
    "{name}={value}",
    '{name}="{value}"',
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "{name} => '{value}'",
)
_SECRET_SENTENCE_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "the password is {value}",
    "my key is {value}",
    "postgres://admin:{value}@db.example.com/main",
    "https://deploy:{value}@git.example.org",
)


def _generate_string(
    rng: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _generate_key(rng: Random) -> str:
    """Generate a key or token that is recognizable as a secret regardless of context."""
    prefix = rng.choice(
        ("ghp_", "gho_", "sk-", "sk_live_", "npm_", "hf_", "glpat-", "AIza")
    )
    generators: Sequence[Callable[[], str]] = (
        lambda: prefix + _generate_string(rng, _ALPHANUMERIC_CHARS, 20, 48),
        lambda: prefix + _generate_string(rng, _URL_SAFE_CHARS, 24, 48),
        lambda: rng.choice(("AKIA", "ASIA"))
        + _generate_string(rng, string.ascii_uppercase + "234567", 15)
        + "7",
        lambda: f"xoxb-{rng.getrandbits(40)}-{rng.getrandbits(40)}-{_generate_string(rng, _ALPHANUMERIC_CHARS, 24)}",
        lambda: "eyJ"
        + ".".join(_generate_string(rng, _URL_SAFE_CHARS, 20, 60) for _ in range(3)),
        lambda: _generate_string(rng, _ALPHANUMERIC_CHARS + "+/", 30, 64)
        + rng.choice(("", "=", "==")),
        lambda: _generate_string(rng, _ALPHANUMERIC_CHARS, 24, 64),
        lambda: _generate_string(
            rng, rng.choice((_HEX_CHARS, _HEX_CHARS, _HEX_CHARS.upper())), 32, 64
        ),
    )
    return rng.choice(generators)()


def _generate_password(rng: Random, word: str) -> str:
    """Generate a password that is only recognizable as a secret from its context."""
    candidates = (
        f"{word}{rng.randint(1, 9999)}",
        f"{word.capitalize()}{rng.choice('!#$%&*_-')}{rng.randint(1, 9999)}",
        f"{_generate_string(rng, _ALPHANUMERIC_CHARS, 7, 19)}{rng.randint(0, 9)}",
        f"{rng.randint(0, 9)}{_generate_string(rng, _HEX_CHARS, 11, 23)}",
    )
    return rng.choice(candidates)


def _generate_hard_negative(rng: Random, word: str, other_word: str) -> str:
    randint = rng.randint
    generators: Sequence[Callable[[], str]] = (
        lambda: word,
        lambda: f"{word}{randint(1, 999)}",
        lambda: str(rng.getrandbits(randint(4, 48))),
        lambda: f"v{randint(0, 20)}.{randint(0, 30)}.{randint(0, 9)}",
        lambda: f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:{randint(0, 59):02}:00Z",
        lambda: "-".join(
            _generate_string(rng, _HEX_CHARS, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: ".".join(str(randint(0, 255)) for _ in range(4)),
        lambda: f"+{randint(1, 49)}-{randint(200, 999)}-{randint(100, 999)}-{randint(1000, 9999)}",
        lambda: f"{word}.{other_word}@{other_word}.example.com",
        lambda: f"{word}.{randint(1, 99)}@{other_word}{randint(1, 9)}.example.com",
        lambda: f"https://example.org/{word}/{randint(1, 9999)}/{other_word.capitalize()}-{word}.html?page={randint(1, 99)}",
        lambda: f"/usr/lib/{word}{randint(2, 64)}/{other_word}_{word}.so.{randint(0, 9)}",
        lambda: f"get{word.capitalize()}{other_word.capitalize()}ByIndex()",
        lambda: f"{word}_{other_word}_{word}".upper(),
        lambda: word + other_word + word,
        lambda: f"#{_generate_string(rng, _HEX_CHARS, 6)}",
    )
    value = rng.choice(generators)()
    return value.upper() if rng.random() < 0.1 else value


def generate_example(context: str, rng: Random) -> tuple[str, str, str, bool]:
    """Inject a random value between the words of `context`. Return (text before, value, text after, is_secret)."""
    parts = context.split(" ")
    word, other_word = (
        part if part.isalpha() else "sample" for part in rng.choices(parts, k=2)
    )
    is_secret = rng.random() < 0.5
    use_template = rng.random() < 0.6
    name = rng.choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES)
    if is_secret:
        value = (
            _generate_password(rng, word)
            if use_template and rng.random() < 0.5
            else _generate_key(rng)
        )
        template = (
            rng.choice(_ASSIGNMENT_TEMPLATES + _SECRET_SENTENCE_TEMPLATES)
            if use_template
            else "{value}"
        )
    elif rng.random() < 0.15:
        value, name = word, rng.choice(_SECRET_NAMES)
        template = rng.choice(
            (
                "the {name} is {value}",
                "a {name} {value}",
                "{name}, {value}",
                "{name}. {value}",
            )
        )
    else:
        value = _generate_hard_negative(rng, word, other_word)
        template = rng.choice(_ASSIGNMENT_TEMPLATES) if use_template else "{value}"
    prefix, suffix = template.replace(
        "{name}", name.upper() if rng.random() < 0.2 else name
    ).split("{value}")
    insert_index = rng.randint(0, len(parts))
    separator = rng.choice(" \n")
    before = " ".join(parts[:insert_index])
    after = rng.choice((" ", " ", "\n", "\n", ". ", ", ")) + " ".join(
        parts[insert_index:]
    )
    return (
        before + separator + prefix,
        value,
        suffix + (after if rng.random() < 0.9 else ""),
        is_secret,
    )
