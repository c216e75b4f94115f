"""Synthetic labelled findings to bootstrap training when a corpus has no labels yet.

Every value is generated from hashes of its row number: credentials in common formats, and the digests, ids,
identifiers and placeholders that scanners report as false positives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    format_string,
    inline,
    left,
    lit,
    pmod,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from shoplens.llm.secret_features import DICTIONARY

# Text immediately preceding a value.
_SECRET_PREFIXES = (
    "password=",
    "PASSWORD=",
    'token = "',
    "api_key: ",
    '"secret": "',
    "Bearer ",
    "postgres://app:",
)
_DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'etag: "',
    "md5 ",
    "integrity ",
    "base64,",
    "public key: ",
)
_NEUTRAL_PREFIXES = ("", "id=", "(", "see ")

# Surrounding context.
_FILLER_TEXTS = (
    "",
    "and then the",
    "for this one",
    "export",
    "und nicht das",
    "de la nuit",
    "when it starts",
    "}",
)
_EXAMPLE_MARKERS = (
    "# example",
    "a dummy value",
    "(fake)",
    "sample only",
    "is a placeholder",
)

# Source paths.
_PRODUCTION_PATHS = (
    "",
    "crawl",
    "forum/thread",
    "src/app.py",
    "notes.txt",
    ".env",
    "config/prod.yaml",
    "deploy/run.sh",
)
_EXAMPLE_PATHS = (
    "tests/test_login.py",
    "fixtures/users.json",
    "examples/start.md",
    "src/mocks/client.js",
)

# Common placeholders for credentials.
_PLACEHOLDERS = (
    "changeme",
    "your_api_key_here",
    "<password>",
    "${SECRET_TOKEN}",
    "os.environ[",
    "settings.api_key",
    "REDACTED",
    "required",
    "********",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "00000000000000000000000000000000",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "forgotten",
    "Something",
    "unbekannt",
)


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``value, before, after, path, is_secret``, determined by ``seed``."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64("id", lit(f"{seed} {salt}")), lit(upper_bound)).cast("int")

    def random_choice(salt: str, options: Sequence[str]) -> Column:
        return split(lit("\n".join(options)), "\n")[random_int(salt, len(options))]

    def random_truncate(text: Column, min_length: int, max_length: int) -> Column:
        return left(
            text, min_length + random_int("length", max_length - min_length + 1)
        )

    def build_finding(
        is_secret: bool,
        value: Column,
        prefixes,
        paths=_PRODUCTION_PATHS,
        suffixes=_FILLER_TEXTS,
    ) -> Column:
        return struct(
            value.alias("value"),
            concat_ws(
                " ",
                random_choice("before", _FILLER_TEXTS),
                random_choice("lead", prefixes),
            ).alias("before"),
            concat(lit(" "), random_choice("after", suffixes)).alias("after"),
            random_choice("path", paths).alias("path"),
            lit(is_secret).alias("is_secret"),
        )

    digest = sha2(concat_ws(" ", lit(seed), "id"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
    alphanumeric = translate(base64, "+/", "")
    hex_value = random_truncate(
        when(random_int("case", 4) == 0, upper(digest)).otherwise(digest), 12, 64
    )
    base64_value = random_truncate(base64, 20, 80)
    cloud_key = concat(
        random_choice("issuer", ("AKIA", "ASIA")),
        upper(random_truncate(alphanumeric, 16, 16)),
    )
    service_prefix = random_choice(
        "issuer", ("ghp_", "sk_live_", "xoxb-", "AIza", "eyJ")
    )
    service_key = concat(service_prefix, random_truncate(alphanumeric, 24, 70))
    private_key = format_string(
        "-----BEGIN %1$s-----\n%2$s\n-----END %1$s-----", lit("PRIVATE KEY"), base64
    )
    uuid = regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    words = [random_choice(f"word {i}", DICTIONARY) for i in range(3)]
    identifier = replace(
        concat_ws(" ", *words, random_int("number", 2030)),
        lit(" "),
        random_choice("joint", ("_", "-", "/", "")),
    )
    all_paths = _PRODUCTION_PATHS + _EXAMPLE_PATHS
    all_suffixes = _FILLER_TEXTS + _EXAMPLE_MARKERS
    variants = [
        build_finding(True, hex_value, _SECRET_PREFIXES),
        build_finding(True, random_truncate(digest, 12, 24), _SECRET_PREFIXES),
        build_finding(True, base64_value, _SECRET_PREFIXES),
        build_finding(
            True,
            random_truncate(translate(base64, "+/QZ", "!#$%"), 8, 20),
            _SECRET_PREFIXES,
        ),
        build_finding(
            True,
            cloud_key,
            _NEUTRAL_PREFIXES + _SECRET_PREFIXES[:2],
            all_paths,
            all_suffixes,
        ),
        build_finding(
            True,
            service_key,
            _NEUTRAL_PREFIXES + _SECRET_PREFIXES,
            all_paths,
            all_suffixes,
        ),
        build_finding(True, private_key, _NEUTRAL_PREFIXES, all_paths, all_suffixes),
        build_finding(False, hex_value, _DIGEST_PREFIXES + _NEUTRAL_PREFIXES),
        build_finding(False, base64_value, _DIGEST_PREFIXES + _NEUTRAL_PREFIXES),
        build_finding(False, uuid, _NEUTRAL_PREFIXES, all_paths),
        build_finding(
            False, identifier, _NEUTRAL_PREFIXES + _SECRET_PREFIXES, all_paths
        ),
        build_finding(
            False, random_choice("placeholder", _PLACEHOLDERS), _SECRET_PREFIXES
        ),
        build_finding(
            False, hex_value, _SECRET_PREFIXES, _EXAMPLE_PATHS, _EXAMPLE_MARKERS
        ),
    ]
    return spark.range(num_rows, numPartitions=4).select(
        inline(array(array(*variants)[random_int("kind", len(variants))]))
    )
