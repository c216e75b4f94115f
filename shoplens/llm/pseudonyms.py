"""Format-preserving pseudonymisation of PII using a keyed Feistel network.

Each value is encoded as mixed-radix digits whose domain is exactly the valid values of its format. The network
permutes that domain, so pseudonyms are also valid, distinct values never collide, equal values map to the same
pseudonym across documents without a lookup table, and anyone with the key can restore the originals.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    format_string,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from shoplens.functions.arrays import array_or_empty
from shoplens.llm.expressions import interleave, let, extract_matches, replace_matches
from shoplens.llm.frames import AliasedFrame
from shoplens.operators.frames import with_columns_evaluated_once

ROUNDS = 10

# The years 1900 to 2099 contain 73,049 days, which factors exactly as 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of digit arrays. The two Feistel halves are the digits at even and odd indices."""

    key: str
    inverse: bool = False

    def __call__(self, digits: Column, radices: Column, tweak: str) -> Column:
        # A fixed-length digest unambiguously separates the key from the other inputs to the round function.
        round_key = lit(hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest())
        rounds = sequence(lit(0), lit(ROUNDS - 1))

        def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
            def shift_digit(digit: Column, index: Column, other_half: Column) -> Column:
                digest = sha2(
                    concat_ws(
                        ":", round_key, size(state), round_index, index, other_half
                    ),
                    256,
                )
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    digit - shift if self.inverse else digit + shift, bases[index]
                )
                return when(index % 2 == round_index % 2, shifted).otherwise(digit)

            unchanged_half = F.filter(
                state, lambda _, index: index % 2 != round_index % 2
            ).cast("array<string>")
            return let(
                array_join(unchanged_half, ","),
                lambda half: transform(
                    state, lambda digit, index: shift_digit(digit, index, half)
                ),
            )

        round_order = reverse(rounds) if self.inverse else rounds
        initial_state = digits.cast("array<bigint>")
        return let(
            radices,
            lambda bases: aggregate(
                round_order,
                initial_state,
                lambda state, n: apply_round(state, n, bases),
            ),
        )


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``permute`` returns the pseudonym for a match of ``pattern``, or null if the match is invalid."""

    kind: str
    pattern: str
    permute: Callable[[Column, FeistelCipher], Column]


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise the local part, mapping letters to letters of the same case and digits to digits."""

    def get_ascii_offset(char: Column) -> Column:
        return (
            when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))
        )

    def permute_chars(chars: Column) -> Column:
        digits = transform(chars, lambda char: F.ascii(char) - get_ascii_offset(char))
        radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(26))
        return zip_with(
            chars,
            cipher(digits, radices, "email"),
            lambda char, digit: F.char(get_ascii_offset(char) + digit),
        )

    return replace_matches(value, "[A-Za-z0-9](?=.*@)", permute_chars)


def _pseudonymise_long_number(
    value: Column, cipher: FeistelCipher, is_card: bool
) -> Column:
    """Pseudonymise a card or account number, preserving its first digit and Luhn remainder.

    Valid card numbers therefore stay valid, and other numbers never become valid card numbers.
    """

    def permute_digits(digits: Column) -> Column:
        inner_length = size(digits) - 2
        payload = concat(
            F.slice(digits, 1, 1),
            cipher(
                F.slice(digits, 2, inner_length),
                _decimal_radices(inner_length),
                "number",
            ),
        )
        return let(
            payload,
            lambda permuted: array_append(
                permuted,
                pmod(
                    _luhn_remainder(digits) - _luhn_remainder(_append_zero(permuted)),
                    lit(10),
                ),
            ),
        )

    is_luhn_valid = (
        let(extract_matches(value, r"\d").cast("array<bigint>"), _luhn_remainder) == 0
    )
    return when(
        is_luhn_valid == is_card,
        replace_matches(
            value,
            r"\d",
            lambda matches: let(matches.cast("array<bigint>"), permute_digits),
        ),
    )


def _luhn_remainder(digits: Column) -> Column:
    weighted = transform(reverse(digits), lambda digit, index: digit * (1 + index % 2))
    return (
        aggregate(weighted, lit(0).cast("long"), lambda acc, x: acc + x + floor(x / 10))
        % 10
    )


def _append_zero(digits: Column) -> Column:
    return array_append(digits, lit(0).cast("long"))


def _decimal_radices(count: Column) -> Column:
    return array_repeat(lit(10), count)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving its letters and mod-97 remainder so that its validity is unchanged."""
    country = substring(value, 1, 2)
    check_digits = substring(value, 3, 2).cast("int")
    account = substr(value, lit(5))

    def compute_remainder(account_number: Column) -> Column:
        return _modulo_97(concat(account_number, country, lit("00")))

    def format_iban(new_account: Column) -> Column:
        new_check_digits = 2 + pmod(
            check_digits
            - 2
            + compute_remainder(account)
            - compute_remainder(new_account),
            lit(97),
        )
        return format_string("%s%02d%s", country, new_check_digits, new_account)

    return let(
        replace_matches(
            account,
            r"\d",
            lambda digits: cipher(digits, _decimal_radices(size(digits)), "iban"),
        ),
        format_iban,
    )


def _modulo_97(text: Column) -> Column:
    """Compute the mod-97 remainder, treating the letters A to Z as the numbers 10 to 35."""
    numbers = transform(
        extract_matches(text, "[A-Z0-9]"), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )


def _iban_pattern(length: int, countries: str) -> str:
    """Build an IBAN regex: country, check digits 02 to 98, then the account in groups of four, ending in a digit."""
    num_groups, remainder = divmod(length - 5, 4)
    return rf"(?:{countries})(?!0[01]|99)\d\d(?: ?[A-Z0-9]{{4}}){{{num_groups}}} ?[A-Z0-9]{{{remainder}}}\d"


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving any international prefix: one digit for +1 and +7, otherwise two."""
    return replace_matches(
        value,
        r"(?<!\+|\+[2-689])\d",
        lambda digits: cipher(digits, _decimal_radices(size(digits)), "phone"),
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving each octet's width: 0 to 9, 10 to 99 or 100 to 255."""

    def permute_octets(octets: Column) -> Column:
        def select_by_width(*values: int) -> Column:
            return transform(
                octets, lambda octet: element_at(lit(list(values)), F.length(octet))
            )

        digits = zip_with(
            octets,
            select_by_width(0, 10, 100),
            lambda octet, lower_bound: octet.cast("int") - lower_bound,
        )
        permuted = cipher(digits, select_by_width(10, 90, 156), "ip")
        return zip_with(
            permuted,
            select_by_width(0, 10, 100),
            lambda digit, lower_bound: digit + lower_bound,
        )

    return replace_matches(value, r"\d+", permute_octets)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN, keeping the area within 001 to 899 (excluding 666) and the group and serial non-zero."""

    def format_ssn(digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(cipher(digits, lit([898, 99, 9999]), "ssn"), format_ssn)


def _pseudonymise_date(value: Column, cipher: FeistelCipher, layout: str) -> Column:
    """Pseudonymise a date. Equal dates map to the same date regardless of their format."""
    epoch = lit(_FIRST_DAY).cast("date")
    low_radix = _DAY_RADICES[1]

    def permute_day_offset(day_offset: Column) -> Column:
        digits = cipher(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit(list(_DAY_RADICES)),
            "date",
        )
        return when(
            day_offset.isNotNull(),
            let(digits, lambda permuted: permuted[0] * low_radix + permuted[1]).cast(
                "int"
            ),
        )

    return date_format(
        date_add(
            epoch, let(datediff(try_to_date(value, layout), epoch), permute_day_offset)
        ),
        layout,
    )


# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT",
    28: "CY|HU|PL",
}

# Detection patterns for each kind of PII.
_IBAN_PATTERN = rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(starmap(_iban_pattern, _IBAN_COUNTRIES_BY_LENGTH.items()))})"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_LONG_NUMBER_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    PiiFormat("iban", _IBAN_PATTERN, _pseudonymise_iban),
    PiiFormat(
        "card", _LONG_NUMBER_PATTERN, partial(_pseudonymise_long_number, is_card=True)
    ),
    PiiFormat(
        "account",
        _LONG_NUMBER_PATTERN,
        partial(_pseudonymise_long_number, is_card=False),
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
        _pseudonymise_phone,
    ),
    PiiFormat(
        "social_security",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d",
        partial(_pseudonymise_date, layout="yyyy-MM-dd"),
    ),
    PiiFormat(
        "date",
        rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
        partial(_pseudonymise_date, layout="dd.MM.yyyy"),
    ),
    PiiFormat(
        "date",
        rf"\d\d/\d\d/{_YEAR_PATTERN}",
        partial(_pseudonymise_date, layout="MM/dd/yyyy"),
    ),
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add ``pii_kinds``, the kind of each replacement in text order.

    Text length is preserved. Values that fail validation, such as 30 February or an octet above 255, are left
    unchanged. Null or empty texts are unchanged and get an empty ``pii_kinds``. Rows are processed independently,
    so duplicates are kept and empty input returns no rows. Other columns pass through, except that an existing
    ``pii_kinds`` column is overwritten.

    Digests of the key appear in the query plan, so treat Spark event logs as being as sensitive as the key.
    """
    return _replace_pii(docs, FeistelCipher(key), formats)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), formats)


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")
    alternatives = "|".join(dict.fromkeys(pii_format.pattern for pii_format in formats))
    pattern = rf"(?<![A-Za-z0-9])(?:{alternatives})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
    aliased = AliasedFrame(docs)
    text = aliased["text"]

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            pseudonym = when(
                value.rlike(rf"\A(?:{pii_format.pattern})\z"),
                pii_format.permute(value, cipher),
            )
            return let(
                pseudonym,
                lambda result: when(
                    result.isNotNull(), _replacement_struct(result, pii_format.kind)
                ),
            )

        return coalesce(*map(try_format, formats), _replacement_struct(value, None))

    df = with_columns_evaluated_once(
        aliased.rows,
        entries=transform(extract_matches(text, pattern), build_replacement),
    )
    replaced_text = when(
        array_size("entries") > 0,
        interleave(split(text, pattern), col("entries.value")),
    )
    kinds = array_or_empty(array_compact("entries.kind"))
    return aliased.restore(df, text=replaced_text.otherwise(text), pii_kinds=kinds)


def _replacement_struct(value: Column, kind: str | None) -> Column:
    return struct(value.alias("value"), lit(kind).cast("string").alias("kind"))
