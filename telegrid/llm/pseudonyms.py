"""Format-preserving pseudonymization of PII, implemented with column expressions only.

A value that passes validation for its PII kind is encoded as mixed-radix digits, such that any combination of
digits decodes to another valid value. A Feistel network keyed by a secret encrypts those digits, and the result is
written back with the original separators. Equal values therefore map to the same pseudonym in every document
regardless of punctuation, distinct values never collide, and anyone with the secret can reverse the mapping.

The secret appears in query plans. Keep those private, or mask it with ``spark.sql.redaction.string.regex``.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    decode,
    element_at,
    flatten,
    format_string,
    get,
    left,
    lit,
    lpad,
    make_date,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from telegrid.functions.arrays import array_literal
from telegrid.llm.columns import count_below, let_bind, with_fields

FEISTEL_ROUNDS = 10

# One- and two-digit country calling codes, excluding +1. All other codes have three digits.
_CALLING_CODE_PATTERN = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Calling codes of countries with fixed-length phone numbers, keyed by the usual national number length.
_CALLING_CODES_BY_NATIONAL_LENGTH = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 56 61 351 380 420",
    10: "7 30 44 52 57 90 91",
}

# Cycle walking re-encrypts invalid dates. About 1 in 30 is invalid, so the risk of hitting this limit is negligible.
_MAX_DATE_CYCLE_WALKS = 32
# Shorter ranges of same-case letters belong to an alphabet that interleaves uppercase and lowercase code points.
_MIN_CASE_LETTERS = 7

Cipher = Callable[[Column, Column], Column]


def feistel(
    digits: Column, radices: Column, secret: str, tweak: str, *, reverse: bool = False
) -> Column:
    """Encrypt or decrypt a digit array. Each round adds a keyed hash of the even positions to the odd, or vice versa."""

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1).cast(
            "array<string>"
        )
        round_hash = sha2(
            concat_ws(
                ":",
                lit(secret),
                lit(tweak),
                size(state),
                round_idx,
                fixed_half,
                lit(secret),
            ),
            256,
        )

        def shift_digit(digest: Column, digit: Column, i: Column) -> Column:
            shift = pmod(xxhash64(digest, i), radices[i]) * ((i + round_idx + 1) % 2)
            return pmod(digit - shift if reverse else digit + shift, radices[i]).cast(
                "int"
            )

        return let_bind(
            round_hash,
            lambda digest: transform(
                state, lambda digit, i: shift_digit(digest, digit, i)
            ),
        )

    rounds = list(range(FEISTEL_ROUNDS))
    return aggregate(
        lit(rounds[::-1] if reverse else rounds), digits.cast("array<int>"), apply_round
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value``, in order, with those of the ``digits`` string."""

    def replace_char(new_digits: Column, char: Column, i: Column) -> Column:
        digit_pos = F.length(_extract_digits(left(value, i + 1)))
        return when(
            char.rlike("[0-9]"), substring(new_digits, digit_pos, lit(1))
        ).otherwise(char)

    return let_bind(
        digits,
        lambda new: _join_parts(
            transform(split(value, ""), lambda char, i: replace_char(new, char, i))
        ),
    )


def _join_parts(parts: Column, separator: str = "") -> Column:
    return array_join(parts.cast("array<string>"), separator)


def _split_digit_groups(digits: Column, widths: Sequence[int]) -> list[Column]:
    """Split the trailing digits of a string into integers of the given widths."""
    return [
        substring(digits, -sum(widths[i:]), width).cast("int")
        for i, width in enumerate(widths)
    ]


def _luhn_check_digit(digits: Column) -> Column:
    weighted = transform(F.reverse(digits), lambda digit, i: digit * (2 - i % 2))
    return pmod(
        -aggregate(weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int")),
        lit(10),
    )


def _card_digits(value: Column) -> Column:
    return split(_extract_digits(value), "").cast("array<int>")


def _passes_luhn(digits: Column) -> Column:
    return _luhn_check_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
        digits, -1
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving the two-digit network prefix and recomputing the Luhn check digit."""

    def encrypt(digits: Column) -> Column:
        n_inner = size(digits) - 3
        payload = concat(
            F.slice(digits, 1, 2),
            cipher(F.slice(digits, 3, n_inner), array_repeat(lit(10), n_inner)),
        )
        card_number = let_bind(
            payload,
            lambda bound: _join_parts(array_append(bound, _luhn_check_digit(bound))),
        )
        return when(_passes_luhn(digits), _replace_digits(value, card_number))

    return let_bind(_card_digits(value), encrypt)


def _split_card_numbers(value: Column) -> Column:
    """Split a match so that each card number is its own segment, testing every window of four 4-digit groups.

    When valid numbers overlap, prefer those that do not start with a year, then the leftmost.
    """

    def split_segments(match_bytes: Column) -> Column:
        def slice_at(group_idx: Column, length: int, offset: int = 0) -> Column:
            return substring(match_bytes, 5 * group_idx + offset + 1, lit(length)).cast(
                "string"
            )

        def classify_window(window: Column) -> Column:
            is_card = when(
                window.rlike(f"^(?:{_CARD_PATTERN})$"),
                let_bind(_card_digits(window), _passes_luhn),
            )
            return when(
                is_card, when(window.rlike(f"^{_YEAR_PATTERN}"), "y").otherwise("c")
            ).otherwise("-")

        def to_segments(label: Column, group_idx: Column) -> Column:
            card = array(slice_at(group_idx, 19), slice_at(group_idx, 1, offset=19))
            return (
                when(label == "C", card)
                .when(label == "_", array())
                .otherwise(array(slice_at(group_idx, 5)))
            )

        group_indices = sequence(lit(0), (F.length(match_bytes) / 5).cast("int"))
        labels = _join_parts(
            transform(
                group_indices, lambda i: let_bind(slice_at(i, 19), classify_window)
            )
        )
        resolved_labels = regexp_replace(
            regexp_replace(labels, "c...", "C___"), "y[y-]{3}", "C___"
        )
        return flatten(transform(split(resolved_labels, ""), to_segments))

    return when(
        value.rlike(f"^{_DIGIT_GROUPS_PATTERN}$"),
        let_bind(value.cast("binary"), split_segments),
    ).otherwise(array(value))


def _pseudonymize_north_american_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a NANP number, preserving the country code and whether area code and exchange are valid (>= 200)."""
    digits = _extract_digits(value)
    *codes, line_number = _split_digit_groups(digits, (3, 3, 4))
    minimums = [when(code >= 200, 200).otherwise(0) for code in codes]
    radices = array(
        *(when(code >= 200, 800).otherwise(200) for code in codes), lit(10_000)
    )
    encrypted = cipher(
        array(codes[0] - minimums[0], codes[1] - minimums[1], line_number), radices
    )
    national = let_bind(
        encrypted,
        lambda new: format_string(
            "%03d%03d%04d", new[0] + minimums[0], new[1] + minimums[1], new[2]
        ),
    )
    return _replace_digits(value, concat(left(digits, F.length(digits) - 10), national))


def _pseudonymize_international_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an international phone number, preserving the country calling code."""
    digits = _extract_digits(value)
    calling_code = regexp_extract(digits, _CALLING_CODE_PATTERN, 0)
    national = split(substr(digits, F.length(calling_code) + 1), "")
    encrypted = let_bind(
        national,
        lambda bound: _join_parts(cipher(bound, array_repeat(lit(10), size(bound)))),
    )
    return _replace_digits(value, concat(calling_code, encrypted))


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Map a valid SSN to a valid pseudonym: no part is zero, and the area number is below 900 and not 666."""
    area, group, serial = _split_digit_groups(_extract_digits(value), (3, 2, 4))
    encrypted = cipher(
        array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        lit([898, 99, 9_999]),
    )

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let_bind(encrypted, format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    is_valid = (array_max(octets) < 256) & (_join_parts(octets, ".") == value)
    return when(is_valid, _join_parts(cipher(octets, lit([256] * 4)), "."))


def _is_valid_date(date: Column) -> Column:
    last_day = when(
        date[1].between(1, 12),
        dayofmonth(F.last_day(make_date(date[0], date[1], lit(1)))),
    )
    return date[2].between(1, zeroifnull(last_day))


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date, preserving its length and inferred field order.

    Month and day each stay within their range: 1-9, 10-12 or 13 and above. When the year is last, the date is
    parsed as day-first if it is dot-separated or its first field cannot be a month.
    """
    fields = split(value, "[-/.]")
    numbers = fields.cast("array<int>")
    day_first = value.contains(".") | (numbers[0] > 12)
    field_order = when(numbers[0] > 99, "ymd").when(day_first, "dmy").otherwise("mdy")

    def encrypt(date: Column) -> Column:
        month, day = date[1], date[2]
        min_day = when(day < 10, 1).when(day < 13, 10)
        n_days = when(day < 10, 9).when(day < 13, 3)
        minimums = array(
            lit(1900), when(month < 10, 1).otherwise(10), min_day.otherwise(13)
        )
        radices = array(
            lit(200), when(month < 10, 9).otherwise(3), n_days.otherwise(19)
        )

        def cycle_walk(current: Column, step: Column) -> Column:
            digits = cipher(
                zip_with(current, minimums, lambda part, minimum: part - minimum),
                radices,
            )
            candidate = zip_with(
                digits, minimums, lambda digit, minimum: digit + minimum
            )
            return when((step > 1) & _is_valid_date(current), current).otherwise(
                candidate
            )

        return when(
            _is_valid_date(date),
            aggregate(
                sequence(lit(1), lit(_MAX_DATE_CYCLE_WALKS)),
                date,
                cycle_walk,
                format_date,
            ),
        )

    def format_date(date: Column) -> Column:
        def format_field(original: Column, name: Column) -> Column:
            return lpad(
                date[position(name, lit("ymd")) - 1].cast("string"),
                F.length(original),
                "0",
            )

        return _replace_digits(
            value, _join_parts(zip_with(fields, split(field_order, ""), format_field))
        )

    return let_bind(
        array(*(numbers[position(lit(name), field_order) - 1] for name in "ymd")),
        encrypt,
    )


@cache
def alphabets() -> list[range]:
    """Return the substitution alphabets as code point ranges: the digits, and each run of same-case letters.

    The ranges are pinned to Unicode 3.2, so pseudonyms are stable across upgrades.
    """
    ranges = [range(ord("0"), ord("9") + 1)]
    prev_is_short = False
    for category, run in groupby(
        range(0x30000), lambda code: unicodedata.ucd_3_2_0.category(chr(code))
    ):
        codes = list(run)
        is_letter = category.startswith("L")
        is_short = is_letter and len(codes) < _MIN_CASE_LETTERS
        if is_letter:
            ranges.append(
                range(
                    ranges.pop().start if is_short and prev_is_short else codes[0],
                    codes[-1] + 1,
                )
            )
        prev_is_short = is_short
    return ranges


def _pseudonymize_email_local_part(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an email's local part. Letters and digits stay in their alphabets; other characters are unchanged."""
    alphabet_lookup = array_literal(
        [[alphabet.start, len(alphabet)] for alphabet in alphabets()], "array<int>"
    )

    def find_alphabet(code: Column) -> Column:
        candidate = get(
            alphabet_lookup,
            count_below([alphabet.start for alphabet in alphabets()], code + 1) - 1,
        )
        return let_bind(
            candidate,
            lambda entry: when(code < entry[0] + entry[1], entry).otherwise(
                array(code, lit(1))
            ),
        )

    def encrypt(codes: Column, char_alphabets: Column) -> Column:
        digits = zip_with(
            codes, char_alphabets, lambda code, alphabet: code - alphabet[0]
        )
        encrypted = cipher(
            digits, transform(char_alphabets, lambda alphabet: alphabet[1])
        )
        utf32_hex = zip_with(
            encrypted,
            char_alphabets,
            lambda digit, alphabet: lpad(F.hex(digit + alphabet[0]), 8, "0"),
        )
        return decode(unhex(_join_parts(utf32_hex)), "UTF-32")

    code_points = transform(split(value, ""), lambda char: F.ascii(char))
    return let_bind(
        code_points,
        lambda codes: let_bind(
            transform(codes, find_alphabet), lambda bound: encrypt(codes, bound)
        ),
    )


@dataclass(frozen=True)
class PiiKind:
    """A PII format: its regex and its ``pseudonym`` function, which returns null if a match fails validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def _build_international_phone_pattern() -> str:
    """Build a regex that stops at the country's number length or, as a fallback, before a short group after a long one."""
    digit = r"(?:[ -]?\d)"
    trailing = r"(?<=\d{4}) \d\d?(?!\d)"
    by_length = (
        f"(?:{codes.replace(' ', '|')}){digit}{{{length}}}"
        for length, codes in _CALLING_CODES_BY_NATIONAL_LENGTH.items()
    )
    return rf"\+(?:{'|'.join(by_length)}|[2-9]{digit}{{7}}(?:(?!{trailing}){digit}){{0,7}})"


_YEAR_PATTERN = r"(?:19|20)\d\d"
_CARD_PATTERN = r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -](?:\d{5}|\d{4}(?!(?:[ -]\d{4}){3})))"
_DIGIT_GROUPS_PATTERN = r"\d{4}(?:[ -]\d{4}(?![-/.]\d\d?[-/.]\d\d?(?!\d))){3,}"
_DATE_PATTERN = "|".join(
    rf"{_YEAR_PATTERN}[{sep}]\d\d?[{sep}]\d\d?|\d\d?[{sep}]\d\d?[{sep}]{_YEAR_PATTERN}"
    for sep in "-/."
)
NUMERIC_KINDS = (
    PiiKind("card", _CARD_PATTERN, _pseudonymize_card),
    PiiKind(
        "phone",
        r"(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiKind(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiKind(
        "international_phone",
        _build_international_phone_pattern(),
        _pseudonymize_international_phone,
    ),
    PiiKind("social_security_number", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiKind("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiKind("date", _DATE_PATTERN, _pseudonymize_date),
)

_NUMERIC_PII_PATTERN = (
    r"(?=[\d(+])(?<![A-Za-z\d])(?<!\d\.)"
    f"(?:{'|'.join([_DIGIT_GROUPS_PATTERN, *(kind.pattern for kind in NUMERIC_KINDS)])})"
    r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"
)

# Thai, Japanese and Chinese put no space before an address, so a Latin letter after those scripts starts the local part.
_IN_NAME = r"[\p{L}\p{M}\d._%+-]"
_NEW_NAME = r"(?<=[\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF])(?=[A-Za-z])"
_EMAIL_KIND = PiiKind(
    "email",
    f"{_IN_NAME}(?:(?!{_NEW_NAME}){_IN_NAME})*+",
    _pseudonymize_email_local_part,
)
_EMAIL_PATTERN = rf"(?:(?<!{_IN_NAME})|{_NEW_NAME}){_EMAIL_KIND.pattern}(?=@[\p{{L}}\d-]++\.[\p{{L}}\d])"


def pseudonymize(
    documents: DataFrame, secret: str, *, reverse: bool = False
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``replaced``, an array with the PII kind of each changed value.

    Supports card, phone and social security numbers, IPv4 addresses, dates from 1900 to 2099, and email local
    parts of any length and script. Matches that fail validation, such as a card number with a wrong check digit
    or 30 February, are left unchanged. A very short value, such as a one-letter local part, may map to itself.

    ``reverse`` restores the original values. It can misidentify a card number next to other four-digit groups
    if one of them forms another valid number with three groups of the pseudonym.

    An existing ``replaced`` column is overwritten. Rows are processed independently; null text stays null and gets
    an empty ``replaced`` array.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    passes = [
        (_NUMERIC_PII_PATTERN, _split_card_numbers, NUMERIC_KINDS, ""),
        (_EMAIL_PATTERN, array, [_EMAIL_KIND], "@"),
    ]
    result = struct("text", array().cast("array<string>").alias("replaced"))
    for pass_args in reversed(passes) if reverse else passes:
        result = let_bind(result, _ScanPass(*pass_args, secret, reverse).apply)
    return with_fields(documents, result, "replaced", "text")


@dataclass(frozen=True)
class _ScanPass:
    """A regex find-and-replace pass over texts that contain the substring ``needle``.

    ``cut`` splits each match into candidate values, which are then checked against ``kinds``.
    """

    pattern: str
    cut: Callable[[Column], Column]
    kinds: Sequence[PiiKind]
    needle: str
    secret: str
    reverse: bool

    def apply(self, state: Column) -> Column:
        text = state["text"]

        def rewrite_text(replacements: Column) -> Column:
            segments = zip_with(
                split(text, self.pattern),
                replacements,
                lambda gap, new: concat_ws("", gap, new["value"]),
            )
            replaced = concat(
                state["replaced"], array_compact(flatten(replacements)["kind"])
            )
            return when(
                size(replacements) > 0,
                struct(_join_parts(segments).alias("text"), replaced.alias("replaced")),
            )

        def pseudonymize_match(match: Column) -> Column:
            return transform(self.cut(match), lambda value: self._replacement(value))

        replacements = transform(
            regexp_extract_all(text, lit(self.pattern), 0), pseudonymize_match
        )
        return coalesce(
            when(text.contains(self.needle), let_bind(replacements, rewrite_text)),
            state,
        )

    def _replacement(self, value: Column) -> Column:
        def to_struct(new_value: Column, kind_name: str | None) -> Column:
            return struct(
                new_value.alias("value"), lit(kind_name).cast("string").alias("kind")
            )

        def try_pseudonymize(kind: PiiKind) -> Column:
            def cipher(digits: Column, radices: Column) -> Column:
                return let_bind(
                    radices,
                    lambda bound: feistel(
                        digits, bound, self.secret, kind.name, reverse=self.reverse
                    ),
                )

            pseudonym = when(
                value.rlike(f"^(?:{kind.pattern})$"), kind.pseudonym(value, cipher)
            )
            return let_bind(
                pseudonym,
                lambda bound: when(bound != value, to_struct(bound, kind.name)),
            )

        return coalesce(*map(try_pseudonymize, self.kinds), to_struct(value, None))
