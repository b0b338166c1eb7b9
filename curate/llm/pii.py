"""Format-preserving pseudonymisation of PII and secrets.

Each value is matched by a regex, validated, and mapped by a keyed permutation to a valid value of the same format:
a card number stays a valid card number, and a date a real date. The mapping is one-to-one and deterministic across
documents and tasks, with no shared lookup table. Text length is preserved.

This is not anonymisation: anyone with the key can reverse it, and pseudonyms reveal the original value's format.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curate.llm.documents import doc_id
from curate.llm.feistel import KeyedPermutation
from curate.llm.tasks import ship_package_to_executors

# One regex per PII type. If several match at the same position, the first takes precedence.
_SECRET_NAMES = r"password|passwd|secret|token|(?:api|access|secret|private)[_-]?key"
_KEY_PREFIXES = r"AKIA|ASIA|gh[pousr]_|xox[abps]-|sk-"
_PATTERNS = {
    "email": r"(?P<email>\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8})[A-Za-z]{2,24}\b",
    "secret": rf"""\w{{0,32}}?(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?(?P<secret>[^\s"']{{8,}})""",
    "access_key": rf"(?:{_KEY_PREFIXES})(?P<access_key>[\w-]{{16,}})",
    "iban": r"(?P<iban>[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?))\b",
    "card": r"(?<!\d\.)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    "ipv4": r"(?<!\d\.)(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})\b(?!\.\d)",
    "date": r"(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\d)",
    "ssn": r"(?P<ssn>\d{3}-\d\d-\d{4})\b",
    "phone": r"(?P<phone>(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ ().-]{0,2}\d){7,14})\b",
}
_CANDIDATE_REGEX = re.compile(rf"(?<!\w)(?:{'|'.join(_PATTERNS.values())})", re.ASCII)

# Every candidate also matches this much cheaper pattern, which lets most texts skip the full regex.
_PREFILTER_PATTERN = rf"\d[ ().-]{{0,2}}\d|@|(?i:{_SECRET_NAMES})|{_KEY_PREFIXES}"

_DATE_LAYOUTS = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)

_DIGITS_AND_LETTERS = (string.digits, string.ascii_lowercase)
_HEX_AND_OTHER_LETTERS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)
_CHARACTERS_PER_BLOCK = 128


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise the ``text`` column. All rows are kept; other columns, nulls and texts without PII are unchanged."""
    return docs.withColumn(
        "text", _replace_text_column(docs, KeyedPermutation(key))["text"]
    )


def reidentify(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise` using the same key."""
    return docs.withColumn(
        "text", _replace_text_column(docs, KeyedPermutation(key).inverse())["text"]
    )


def pseudonym_report(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, ``n_replaced`` and per-type counts such as ``n_email``."""
    return docs.select(
        doc_id(), _replace_text_column(docs, KeyedPermutation(key)).alias("result")
    ).select("doc_id", "result.*")


def replace_values(
    text: str, permutation: KeyedPermutation
) -> tuple[str, Counter[str]]:
    """Return the pseudonymised text and replacement counts by PII type. Invalid candidates are left unchanged."""
    chunks, counts, last_end = [], Counter(), 0
    for pii_type, start, replacement in _iter_replacements(text, permutation):
        chunks += [text[last_end:start], replacement]
        counts[pii_type] += 1
        last_end = start + len(replacement)
    return "".join([*chunks, text[last_end:]]), counts


def _iter_replacements(
    text: str, permutation: KeyedPermutation
) -> Iterator[tuple[str, int, str]]:
    position = 0
    while match := _CANDIDATE_REGEX.search(text, position):
        pii_type = match.lastgroup
        replacement = _REPLACERS[pii_type](match[pii_type], permutation)
        if replacement:
            yield pii_type, match.start(pii_type), replacement
        # A valid value may start inside a candidate that failed validation.
        position = match.end() if replacement else match.start() + 1


def _replace_text_column(docs: DataFrame, permutation: KeyedPermutation) -> Column:
    if not permutation.key:
        raise ValueError("the key must not be empty")
    ship_package_to_executors(docs.sparkSession)
    count_columns = ["n_replaced", *(f"n_{pii_type}" for pii_type in _PATTERNS)]

    @F.arrow_udf(
        ", ".join(["text string", *(f"{name} long" for name in count_columns)])
    )
    def replace_pii(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(
            texts.cast(pa.binary()), _PREFILTER_PATTERN
        ).fill_null(False)
        results = [
            replace_values(text.decode(errors="surrogateescape"), permutation)
            for text in texts.filter(is_candidate).cast(pa.binary()).to_pylist()
        ]
        new_texts = pa.array(
            [text.encode(errors="surrogateescape") for text, _ in results], pa.binary()
        )
        counts_by_type = (
            [row_counts[pii_type] for _, row_counts in results]
            for pii_type in _PATTERNS
        )
        counts = [[row_counts.total() for _, row_counts in results], *counts_by_type]
        columns = [
            pc.replace_with_mask(texts.cast(pa.binary()), is_candidate, new_texts).view(
                pa.string()
            ),
            *(
                pc.replace_with_mask(
                    pa.repeat(0, len(texts)), is_candidate, pa.array(n, pa.int64())
                )
                for n in counts
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["text", *count_columns])

    return replace_pii("text")


def _permute_characters(
    domain: str,
    value: str,
    permutation: KeyedPermutation,
    alphabets: Sequence[str] = _DIGITS_AND_LETTERS,
) -> str:
    """Permute a value, preserving each character's alphabet and case. Characters in no alphabet are unchanged."""
    alphabet_by_char = {
        char: cased
        for lower in alphabets
        for cased in (lower, lower.upper())
        for char in cased
    }
    chars = list(value)
    positions = [pos for pos, char in enumerate(value) if char in alphabet_by_char]
    for start in range(0, len(positions), _CHARACTERS_PER_BLOCK):
        block = {
            pos: alphabet_by_char[value[pos]]
            for pos in positions[start : start + _CHARACTERS_PER_BLOCK]
        }
        permuted = _permute_parts(
            domain, [value[pos] for pos in block], list(block.values()), permutation
        )
        for pos, char in zip(block, permuted):
            chars[pos] = char
    return "".join(chars)


def _permute_parts(
    domain: str,
    parts: Sequence,
    allowed_values: Sequence[Sequence],
    permutation: KeyedPermutation,
) -> list | None:
    """Permute a multi-part value within each part's ``allowed_values``. Return None if any part is invalid."""
    if not all(part in allowed for part, allowed in zip(parts, allowed_values)):
        return None
    digits = [allowed.index(part) for part, allowed in zip(parts, allowed_values)]
    permuted = permutation.of_digits(domain, digits, list(map(len, allowed_values)))
    return [allowed[digit] for digit, allowed in zip(permuted, allowed_values)]


def _restore_separators(original: str, chars: str) -> str:
    """Reinsert the separators of ``original`` into the alphanumeric string ``chars``."""
    remaining = iter(chars)
    return "".join(next(remaining) if char.isalnum() else char for char in original)


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _replace_email(value: str, permutation: KeyedPermutation) -> str:
    """Permute the local part and host separately, so addresses that share a host still do afterwards."""
    local_part, host = value.split("@")
    return f"{_permute_characters('mailbox', local_part, permutation)}@{_permute_characters('host', host, permutation)}"


def _replace_secret(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a secret, preserving hex format. A digit is required to avoid matching prose after "token:"."""
    is_valid = any(char in string.digits for char in value)
    return (
        _permute_characters("secret", value, permutation, _HEX_AND_OTHER_LETTERS)
        if is_valid
        else None
    )


def _replace_access_key(value: str, permutation: KeyedPermutation) -> str:
    return _permute_characters("access_key", value, permutation)


def _replace_iban(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a valid IBAN, preserving the country code and recomputing the check digits."""

    def build_iban(country: str, account: str) -> str:
        number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
        return f"{country}{98 - number % 97:02}{account}"

    iban = _strip_separators(value)
    if build_iban(iban[:2], iban[4:]) != iban:
        return None
    return _restore_separators(
        value, build_iban(iban[:2], _permute_characters("iban", iban[4:], permutation))
    )


def _replace_card(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a valid card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def append_luhn_digit(digits: str) -> str:
        weighted = (
            int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(digits))
        )
        return (
            f"{digits}{-sum(product // 10 + product % 10 for product in weighted) % 10}"
        )

    number = _strip_separators(value)
    if number[0] not in "23456" or append_luhn_digit(number[:-1]) != number:
        return None
    return _restore_separators(
        value,
        append_luhn_digit(
            number[0] + _permute_characters("card", number[1:-1], permutation)
        ),
    )


def _replace_ipv4(value: str, permutation: KeyedPermutation) -> str | None:
    octets = value.split(".")
    permuted = _permute_parts(
        "ipv4",
        list(map(int, octets)),
        [_OCTETS_BY_LENGTH[len(octet)] for octet in octets],
        permutation,
    )
    return permuted and ".".join(map(str, permuted))


def _replace_ssn(value: str, permutation: KeyedPermutation) -> str | None:
    permuted = _permute_parts(
        "ssn", list(map(int, value.split("-"))), _SSN_PARTS, permutation
    )
    return permuted and "{:03}-{:02}-{:04}".format(*permuted)


def _replace_phone(value: str, permutation: KeyedPermutation) -> str:
    """Permute at most the last ten digits, so a number maps consistently with or without its country code."""
    digits = _strip_separators(value)
    prefix_len = max(len(digits) - 10, value.startswith("+"))
    return _restore_separators(
        value,
        digits[:prefix_len]
        + _permute_characters("phone", digits[prefix_len:], permutation),
    )


def _replace_date(value: str, permutation: KeyedPermutation) -> str | None:
    """Permute a date consistently across formats, except that day-first dates cycle-walk until they round-trip."""
    day, date_format = _parse_date(value)
    while day:
        day_offset = permutation.of_number(
            "date", (day - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1
        )
        day = _FIRST_DAY + timedelta(day_offset)
        if _parse_date(replacement := day.strftime(date_format)) == (day, date_format):
            return replacement
    return None


def _parse_date(value: str) -> tuple[date | None, str]:
    for date_format in _DATE_LAYOUTS:
        try:
            day = datetime.strptime(value, date_format).date()
        except ValueError:
            continue
        if _FIRST_DAY <= day <= _LAST_DAY:
            return day, date_format
    return None, ""


_REPLACERS: dict[str, Callable[[str, KeyedPermutation], str | None]] = {
    "email": _replace_email,
    "secret": _replace_secret,
    "access_key": _replace_access_key,
    "iban": _replace_iban,
    "card": _replace_card,
    "ipv4": _replace_ipv4,
    "date": _replace_date,
    "ssn": _replace_ssn,
    "phone": _replace_phone,
}
