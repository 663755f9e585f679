"""Replace PII with keyed, format-preserving pseudonyms using only column expressions.

Each valid card, account, social security or phone number, address or date is encoded as a tuple of
integers whose domain sizes are set by its format. A Feistel network permutes the tuple (Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002), and the result is rendered in the original
format. Pseudonyms are therefore valid values, consistent across documents and formats, collision-free,
and reversible with the key. No shuffle or stored mapping is required.

The key is a literal in the query plan, so plans and event logs must be protected like the key itself.
Small domains are vulnerable to frequency analysis: this is pseudonymization, not anonymization.
"""

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    nullifzero,
    pmod,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

_FEISTEL_ROUNDS = 10
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_MIN_DATE = "1900-01-01"
# The years 1900 through 2099 contain 17 * 4297 days.
_DATE_DOMAIN_FACTORS = (17, 4297)
# About 60% of dates fall after the 12th, so cycle walking to one is extremely unlikely to hit this limit.
_MAX_CYCLE_WALK_STEPS = 64

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_DAY_FIRST_PATTERN = r"(?:1[3-9]|[23]\d)/\d\d/\d{4}"
# Maps each date pattern to its field order and a format string taking year, month, day and month name.
# Unlike ``date_format``, these are independent of the time zone. The first matching pattern is used.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": ("ymd", "%1$04d-%2$02d-%3$02d"),
    r"\d{4}/\d\d/\d\d": ("ymd", "%1$04d/%2$02d/%3$02d"),
    _DAY_FIRST_PATTERN: ("dmy", "%3$02d/%2$02d/%1$04d"),
    r"\d\d/\d\d/\d{4}": ("mdy", "%2$02d/%3$02d/%1$04d"),
    r"\d\d\.\d\d\.\d{4}": ("dmy", "%3$02d.%2$02d.%1$04d"),
    rf"{_MONTH_PATTERN} \d\d?, \d{{4}}": ("mdy", "%4$s %3$d, %1$04d"),
    rf"\d\d? {_MONTH_PATTERN} \d{{4}}": ("dmy", "%3$d %4$s %1$04d"),
}

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
_SIGNIFICANT_HEX_PATTERN = r"(?<=:0{0,3})[1-9a-fA-F]\p{XDigit}*"
_EMAIL_PATTERN = (
    r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+@(?=[\p{L}\d-]{1,63}+\.[\p{L}\d])"
)
# Number boundaries: a match must not be joined to adjacent text by a letter, digit or decimal point.
_NUMBER_START = r"(?=[\dA-Z+(])(?<![\p{L}\d_])(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\d_]|\.\d)"
_PII_PATTERNS = {
    "card": r"[1-9]\d{12,18}|[1-9]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{5}|-\d{6}-\d{5})",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "ipv6": rf"[23]\p{{XDigit}}{{3}}(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{0,6}}:(?:(?::{_HEXTET_PATTERN}){{1,6}}|:))",
    "date": "|".join(_DATE_FORMATS),
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
}
_TIMESTAMP_DATE_PATTERN = r"\d{4}-\d\d-\d\d(?=T\d\d:)"
_PII_CANDIDATE_PATTERN = f"{_EMAIL_PATTERN}|{_NUMBER_START}(?:(?:{'|'.join(_PII_PATTERNS.values())}){_NUMBER_END}|{_TIMESTAMP_DATE_PATTERN})"


def pseudonymize(text_col: str, key: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of PII replaced, in order of appearance.

    - card: 13 to 19 digits that pass the Luhn check. Preserves the first digit and recomputes the check digit.
    - iban: an account number that passes the mod-97 check. Preserves the country and recomputes the check digits.
    - ssn: AAA-GG-SSSS with a valid area, group and serial number.
    - ipv4: four octets up to 255. Preserves the number of digits in each octet.
    - ipv6: a global address, full or compressed. Preserves the first group and all leading zeros.
    - date: a date from 1900 to 2099, formatted as yyyy-MM-dd, yyyy/MM/dd, MM/dd/yyyy, dd.MM.yyyy,
      'May 4, 2021' or '4 May 2021'. dd/MM/yyyy is also recognized when the day is above 12. Its pseudonym
      must also have a day above 12, so consistency and uniqueness are only guaranteed within that format.
    - phone: a North American number, or a plus sign followed by 8 to 15 digits. Replaces the last ten digits,
      but always preserves the first three of an international number outside North America.
    - email: replaces each ASCII letter and digit before the @ within its character class. Preserves the domain.

    Candidates that fail validation are left unchanged, and only dates with month names can change the text
    length. Null text stays null, with no kinds. The result does not depend on other rows or columns.
    """
    return _replace_pii(
        col(text_col).cast("string"), _Network.keyed(key, inverse=False)
    )


def depseudonymize(text_col: str, key: str) -> Column:
    """Restore the original text by reversing ``pseudonymize`` with the same key.

    All values are recovered, but '04 May 2021' loses its leading zero and an IPv6 address may be lowercased.
    """
    return _replace_pii(
        col(text_col).cast("string"), _Network.keyed(key, inverse=True)
    ).text


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class _Network:
    """A Feistel network that uses keyed SHA-256 as its round function."""

    secret: str
    inverse: bool

    @classmethod
    def keyed(cls, key: str, inverse: bool) -> "_Network":
        if not key:
            raise ValueError("The key must not be empty")
        return cls(hashlib.sha256(key.encode()).hexdigest(), inverse)

    def permute(self, kind: str, values: Column, sizes: Column) -> Column:
        """Permute integer arrays with domain ``sizes``. Each round shifts alternate elements by a hash of the rest."""

        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, index: (index + round_index) % 2 == 1
            )
            seed = concat_ws(
                "|",
                lit(self.secret),
                lit(kind),
                round_index,
                fixed_half.cast("array<string>"),
            )

            def shift_element(value: Column, index: Column) -> Column:
                digest = sha2(concat_ws("|", seed, index, sizes[index]), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    value - shift if self.inverse else value + shift, sizes[index]
                )
                return when((index + round_index) % 2 == 0, shifted).otherwise(value)

            return transform(state, shift_element)

        rounds = lit(sorted(range(_FEISTEL_ROUNDS), reverse=self.inverse))
        return aggregate(rounds, values.cast("array<long>"), apply_round)

    def permute_digits(self, kind: str, digits: Column) -> Column:
        """Map a string of 2 to 18 digits to a digit string of the same length."""
        n_left = shiftright(length(digits), 1)
        widths = n_left, length(digits) - n_left
        halves = array(left(digits, widths[0]), right(digits, widths[1]))
        permuted = self.permute(
            kind, halves, array(*(F.pow(10, width).cast("long") for width in widths))
        )
        padded = zip_with(
            permuted,
            array(*widths),
            lambda half, width: lpad(half.cast("string"), width, "0"),
        )
        return array_join(padded, "")

    def permute_characters(self, kind: str, text: Column) -> Column:
        """Permute ASCII digits, lowercase letters and uppercase letters, each within its character class."""

        def get_alphabet(char: Column) -> Column:
            return coalesce(
                *(
                    when(lit(alphabet).contains(char), alphabet)
                    for alphabet in _ALPHABETS
                ),
                char,
            )

        def substitute_characters(alphabets: Column) -> Column:
            ranks = zip_with(
                split(text, ""),
                alphabets,
                lambda char, alphabet: position(char, alphabet) - 1,
            )
            sizes = transform(alphabets, lambda alphabet: length(alphabet))
            permuted = _let(
                sizes, lambda bound_sizes: self.permute(kind, ranks, bound_sizes)
            )
            return zip_with(
                permuted,
                alphabets,
                lambda rank, alphabet: substring(
                    alphabet, rank.cast("int") + 1, lit(1)
                ),
            )

        return array_join(
            _let(transform(split(text, ""), get_alphabet), substitute_characters), ""
        )


def _replace_pii(text: Column, network: _Network) -> Column:
    permuters = dict(
        card=_permute_card,
        iban=_permute_iban,
        ssn=_permute_ssn,
        ipv4=_permute_ipv4,
        ipv6=_permute_ipv6,
        date=_permute_date,
        phone=_permute_phone,
    )

    def classify_and_permute(token: Column) -> Column:
        def build_match(
            kind: str, permuter: Callable[[Column, _Network], Column]
        ) -> Column:
            return struct(
                lit(kind).alias("kind"),
                permuter(token, network).alias("pseudonym"),
                token.alias("token"),
            )

        cases = when(token.endswith("@"), build_match("email", _permute_email))
        for kind, pattern in _PII_PATTERNS.items():
            cases = cases.when(
                token.rlike(f"^(?:{pattern})$"), build_match(kind, permuters[kind])
            )
        return cases

    def apply_replacements(matches: Column) -> Column:
        parts = zip_with(
            split(text, _PII_CANDIDATE_PATTERN),
            matches,
            lambda prefix, match: concat(
                prefix, coalesce(match.pseudonym, match.token, lit(""))
            ),
        )
        kinds = F.filter(matches, lambda match: match.pseudonym.isNotNull()).kind
        new_text = when(size(kinds) > 0, array_join(parts, "")).otherwise(text)
        return struct(new_text.alias("text"), kinds.alias("kinds"))

    tokens = when(
        text.rlike(r"[\d@]"), regexp_extract_all(text, lit(_PII_CANDIDATE_PATTERN), 0)
    ).otherwise(array())
    return _let(transform(tokens, classify_and_permute), apply_replacements)


def _extract_digits(token: Column) -> Column:
    return regexp_replace(token, r"\D", "")


def _apply_token_format(token: Column, chars: Column) -> Column:
    """Replace the token's digits and letters with ``chars``, preserving its separators."""
    merged = zip_with(
        split(token, r"\w"),
        split(chars, ""),
        lambda sep, char: concat_ws("", sep, char),
    )
    return array_join(merged, "")


def _permute_card(token: Column, network: _Network) -> Column:
    def append_check_digit(payload: Column) -> Column:
        candidates = transform(
            lit(list(string.digits)), lambda digit: concat(payload, digit)
        )
        return F.filter(candidates, lambda number: call_function("luhn_check", number))[
            0
        ]

    def permute_if_valid(digits: Column) -> Column:
        account = network.permute_digits(
            "card", substring(digits, lit(2), length(digits) - 2)
        )
        number = _let(concat(substring(digits, 1, 1), account), append_check_digit)
        return when(
            call_function("luhn_check", digits), _apply_token_format(token, number)
        )

    return _let(_extract_digits(token), permute_if_valid)


def _permute_iban(token: Column, network: _Network) -> Column:
    def update_checksum(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char > "9", 100).otherwise(10)
            + conv(char, 36, 10).cast("int")
        ) % 97

    def build_iban(account: Column) -> Column:
        country = substring(token, 1, 2)
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_checksum
        )
        return _apply_token_format(
            token, format_string("%s%02d%s", country, 98 - remainder, account)
        )

    def permute_if_valid(account: Column) -> Column:
        return when(
            build_iban(account) == token,
            _let(network.permute_characters("iban", account), build_iban),
        )

    return _let(substr(replace(token, lit(" ")), lit(5)), permute_if_valid)


def _permute_ssn(token: Column, network: _Network) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 excluding 666, group 1-99 and serial 1-9999."""

    def format_ssn(ranks: Column) -> Column:
        new_area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (split(token, "-")[index].cast("int") for index in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, _let(network.permute("ssn", ranks, lit([898, 99, 9999])), format_ssn)
    )


def _permute_ipv4(token: Column, network: _Network) -> Column:
    def permute_octets(octets: Column) -> Column:
        def select_by_width(*choices: int) -> Column:
            return transform(
                octets, lambda octet: element_at(lit(list(choices)), length(octet))
            )

        ranks = zip_with(
            octets,
            select_by_width(0, 10, 100),
            lambda octet, offset: octet.cast("int") - offset,
        )
        permuted = network.permute("ipv4", ranks, select_by_width(10, 90, 156))
        return zip_with(
            permuted,
            select_by_width(0, 10, 100),
            lambda rank, offset: (rank + offset).cast("string"),
        )

    return array_join(_let(split(token, r"\."), permute_octets), ".")


def _permute_ipv6(token: Column, network: _Network) -> Column:
    def get_lower_bound(group: Column) -> Column:
        return F.pow(16, length(group) - 1).cast("int")

    def permute_groups(groups: Column) -> Column:
        ranks = transform(
            groups,
            lambda group: conv(group, 16, 10).cast("int") - get_lower_bound(group),
        )
        permuted = network.permute(
            "ipv6", ranks, transform(groups, lambda group: 15 * get_lower_bound(group))
        )
        new_groups = zip_with(
            permuted, groups, lambda rank, group: F.hex(rank + get_lower_bound(group))
        )
        parts = zip_with(
            split(token, _SIGNIFICANT_HEX_PATTERN),
            new_groups,
            lambda prefix, group: concat_ws("", prefix, group),
        )
        is_valid = regexp_count(token, lit(f"{_HEXTET_PATTERN}|::")) <= 8
        return when(
            is_valid & (size(groups) > 0), _let(array_join(parts, ""), restore_case)
        )

    def restore_case(address: Column) -> Column:
        return when(token.rlike("[A-F]"), address).otherwise(lower(address))

    return _let(
        regexp_extract_all(token, lit(_SIGNIFICANT_HEX_PATTERN), 0), permute_groups
    )


def _permute_date(token: Column, network: _Network) -> Column:
    min_date, (n_rows, n_columns) = lit(_MIN_DATE).cast("date"), _DATE_DOMAIN_FACTORS

    def dispatch_on_format(convert: Callable[[str, str], Column]) -> Column:
        cases = (
            when(token.rlike(f"^{pattern}$"), convert(*spec))
            for pattern, spec in _DATE_FORMATS.items()
        )
        return coalesce(*cases)

    def parse_date(field_order: str, _: str) -> Column:
        year, month, day = (
            split(token, r"\W+")[field_order.index(field)] for field in "ymd"
        )
        month_number = nullifzero(array_position(lit(_MONTHS), month)).cast("string")
        return concat_ws("-", year, coalesce(month_number, month), day).try_cast("date")

    def decode_date(pair: Column) -> Column:
        return date_add(min_date, (pair[0] * n_columns + pair[1]).cast("int"))

    def cycle_walk(pair: Column, step: Column) -> Column:
        """Permute on the first step, then only while a dd/MM/yyyy day could be parsed as a month."""
        should_permute = (step == 0) | (
            (dayofmonth(decode_date(pair)) <= 12) & token.rlike(_DAY_FIRST_PATTERN)
        )
        return when(
            should_permute, network.permute("date", pair, lit([n_rows, n_columns]))
        ).otherwise(pair)

    def format_date(pair: Column) -> Column:
        date = decode_date(pair)
        fields = (
            F.year(date),
            F.month(date),
            dayofmonth(date),
            element_at(lit(_MONTHS), F.month(date)),
        )
        return dispatch_on_format(lambda _, fmt: format_string(fmt, *fields))

    def permute_if_valid(rank: Column) -> Column:
        pair = array(floor(rank / n_columns), rank % n_columns).cast("array<long>")
        permuted = aggregate(
            sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS)), pair, cycle_walk, format_date
        )
        return when(rank.between(0, n_rows * n_columns - 1), permuted)

    return _let(datediff(dispatch_on_format(parse_date), min_date), permute_if_valid)


def _permute_phone(token: Column, network: _Network) -> Column:
    def permute_suffix(digits: Column) -> Column:
        country_code_length = (
            when(token.startswith("+1"), 1).when(token.startswith("+"), 3).otherwise(0)
        )
        prefix_length = greatest(length(digits) - 10, country_code_length)
        new_suffix = _let(
            substr(digits, prefix_length + 1),
            lambda suffix: network.permute_digits("phone", suffix),
        )
        return concat(left(digits, prefix_length), new_suffix)

    return _apply_token_format(token, _let(_extract_digits(token), permute_suffix))


def _permute_email(token: Column, network: _Network) -> Column:
    return network.permute_characters("email", token)
