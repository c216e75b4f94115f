"""Patterns for candidate credentials, and the features used to separate secrets from false positives.

A finding is a struct of ``value``, the text just ``before`` and ``after`` it, and the ``path`` of its file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat_ws, greatest, left, lit, right

from shoplens.llm.expressions import extract_matches

CONTEXT_CHARS = 32

# Key prefixes of well-known services, as documented by their issuers.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
    "-----BEGIN",
)

# Keywords that indicate a credential, a harmless random value, or an example.
CREDENTIAL_WORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "key",
    "credential",
    "auth",
    "bearer",
)
DIGEST_WORDS = (
    "commit",
    "checksum",
    "sha",
    "md5",
    "hash",
    "digest",
    "etag",
    "uuid",
    "integrity",
    "base64",
    "public",
)
EXAMPLE_WORDS = ("example", "sample", "dummy", "fake", "placeholder")

# Path components that indicate dummy data or live configuration.
EXAMPLE_PATHS = (
    "test",
    "tests",
    "fixture",
    "fixtures",
    "example",
    "examples",
    "sample",
    "samples",
    "mock",
    "mocks",
)
SETTINGS_PATHS = (
    "env",
    "config",
    "settings",
    "secrets",
    "credentials",
    "deploy",
    "prod",
)

# Common words in identifiers and placeholders.
DICTIONARY = """
    access account admin api app application args array auth base build cache change class client code config
    content context create current data database default demo description dev document dummy enter env environ
    error event example fake false field file form from get handler header here hidden home http image index
    input insert item key list load local login main manager message model module name new none null number
    object option optional order output page param pass password path placeholder private product project
    public read redacted release replace report request required response result sample secret self server
    service session set settings source src static string system table test text the this time todo token true
    type update url user util value version view with write your
""".split()

# Text preceding a credential: an assignment to a credential keyword, or the ``://user:`` part of a URL.
_ASSIGNMENT_PATTERN = rf"""(?i:{"|".join(CREDENTIAL_WORDS)})["']?[ \t]{{0,3}}(?::=|=>|[=:])[ \t]{{0,3}}["']?"""
_URL_USER_PATTERN = r"://[^\s:/@]{1,64}+:"
CREDENTIAL_PREFIX_PATTERN = rf"\A(?:{_ASSIGNMENT_PATTERN}|{_URL_USER_PATTERN})(?=[^=])"
CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        rf"""{_ASSIGNMENT_PATTERN}[^\s"',;=][^\s"',;]{{4,}}[^\s"',;.]""",
        rf"{_URL_USER_PATTERN}[^\s@/]{{4,}}+(?=@)",
        rf"(?<![\w+/-])(?=[\w+/-]{{20}})(?=[A-Za-z_+/-]*+\d|{'|'.join(ISSUER_PREFIXES)})[\w+/-]++(?:==?(?!\S))?",
    )
)


def extract_features(finding: Column) -> Column:
    """Return a finding's features as an array of doubles. Null fields are treated as empty strings."""
    value, before, after, path = (
        coalesce(finding[name], lit(""))
        for name in ("value", "before", "after", "path")
    )
    before = right(before, lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.length(concat_ws("", extract_matches(value, pattern))) / length

    def contains_keyword(text: Column, keywords: tuple[str, ...]) -> Column:
        return text.rlike(f"(?i)(?<![a-z])(?:{'|'.join(keywords)})(?![a-z])")

    transition_features = [
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio(r"(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"),
        match_ratio(r"\d(?=\d)"),
        match_ratio(r"(.)(?=\1)"),
    ]
    dictionary_features = [
        match_ratio(f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"),
        value.rlike(rf"\A(?:{'|'.join(ISSUER_PREFIXES)})"),
    ]
    path_features = [
        contains_keyword(path, EXAMPLE_PATHS),
        contains_keyword(path, SETTINGS_PATHS),
    ]
    context_features = [
        before.rlike(
            rf"(?i)(?:{'|'.join(CREDENTIAL_WORDS)})\W{{1,10}}\z|{_URL_USER_PATTERN}\z"
        ),
        contains_keyword(before, DIGEST_WORDS),
        concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![\w@.])(?:{'|'.join(EXAMPLE_WORDS)})(?!\.?\w)"
        ),
    ]
    return array(
        *[
            feature.cast("double")
            for feature in (
                length,
                *transition_features,
                *dictionary_features,
                *path_features,
                *context_features,
            )
        ]
    )
