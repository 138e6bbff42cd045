"""Scalar reference implementations of the Feistel network and format-preserving pseudonymization."""

import calendar
import re

import xxhash

from telegrid.llm.pseudonyms import alphabets
from tests.llm.plain import passes_luhn, sha256


def permute_values(values, domains, secret, tweak):
    """Apply the keyed Feistel permutation, mapping each value to an element of its own domain."""
    digits = [
        domain.index(value) for value, domain in zip(values, domains, strict=True)
    ]
    for round_index in range(10):
        hash_inputs = [
            secret,
            tweak,
            len(digits),
            round_index,
            *digits[1 - round_index % 2 :: 2],
            secret,
        ]
        seed = xxhash.xxh64_intdigest(sha256(":".join(map(str, hash_inputs))), 42)
        for pos in range(round_index % 2, len(digits), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(pos.to_bytes(4, "little"), seed), signed=True
            )
            digits[pos] = (digits[pos] + shift) % len(domains[pos])
    return [domain[digit] for digit, domain in zip(digits, domains, strict=True)]


def find_containing_range(value, ranges):
    return next((candidate for candidate in ranges if value in candidate), [value])


def shift_date(value, permute):
    fields = re.findall(r"\d+", value)
    order = (
        "ymd"
        if len(fields[0]) == 4
        else "dmy" if "." in value or int(fields[0]) > 12 else "mdy"
    )
    date = [int(fields[order.index(name)]) for name in "ymd"]
    domains = [
        find_containing_range(
            part, [range(1, 10), range(10, 13), range(13, 32), range(1900, 2100)]
        )
        for part in date
    ]
    while (date := permute(date, domains))[2] > calendar.monthrange(*date[:2])[1]:
        pass
    return "".join(
        str(date["ymd".index(name)]).zfill(len(field))
        for name, field in zip(order, fields, strict=True)
    )


def pseudonym(value, kind, secret):
    def permute(values, domains):
        return permute_values(values, domains, secret, kind)

    def permute_digits(digit_string):
        return "".join(permute(digit_string, ["0123456789"] * len(digit_string)))

    digits = re.sub(r"\D", "", value)
    match kind:
        case "email":
            local_part, email_domain = value.split("@")
            codes = list(map(ord, local_part))
            return (
                "".join(
                    map(
                        chr,
                        permute(
                            codes,
                            [
                                find_containing_range(code, alphabets())
                                for code in codes
                            ],
                        ),
                    )
                )
                + f"@{email_domain}"
            )
        case "ip_address":
            return ".".join(
                map(str, permute(map(int, value.split(".")), [range(256)] * 4))
            )
        case "card":
            payload = digits[:2] + permute_digits(digits[2:-1])
            digits = next(
                filter(
                    passes_luhn,
                    (f"{payload}{check_digit}" for check_digit in range(10)),
                )
            )
        case "phone":
            parts = [int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])]
            domains = [
                *(
                    find_containing_range(code, [range(200), range(200, 1_000)])
                    for code in parts[:2]
                ),
                range(10_000),
            ]
            digits = digits[:-10] + "{:03}{:03}{:04}".format(*permute(parts, domains))
        case "international_phone":
            country_code = re.match(r"\+(\d+) ", value)[1]
            digits = country_code + permute_digits(digits.removeprefix(country_code))
        case "social_security_number":
            domains = [
                [*range(1, 666), *range(667, 900)],
                range(1, 100),
                range(1, 10_000),
            ]
            digits = "{:03}{:02}{:04}".format(
                *permute(map(int, value.split("-")), domains)
            )
        case "date":
            digits = shift_date(value, permute)
    replacement_digits = iter(digits)
    return re.sub(r"\d", lambda _: next(replacement_digits), value)
