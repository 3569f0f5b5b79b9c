"""Spans that are or may be personal data, and their features, as built-in expressions over one row's text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    call_function,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from txlake.llm.spans import let

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 32

# The standard forms. Possessive quantifiers, and starting only where a run starts or the last match ended, find the
# same matches as the plain patterns would, in linear time and without deep recursion.
BASE_PATTERNS = {
    "email": [
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ],
    "ip": [r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"],
    "card": [r"[0-9](?:[\x20-]?[0-9])++"],
    "phone": [r"\+[0-9][\x20().0-9-]+[0-9]"],
}

_AT_PATTERN = (
    r"(?: ?@ ?| ?[\[(](?:at|AT)[\])] ?| (?:at|AT) (?=[\w-]{1,63}+ (?:dot|DOT) ))"
)
_DOT_PATTERN = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?| (?:dot|DOT) )"
# Loose forms, which also match much that is harmless. Each is searched on its own, so their matches may overlap.
CANDIDATE_PATTERNS = {
    "email": [
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,8}}+"
    ],
    "ip": [
        r"(?<!\d)\d{1,3}+(?:(?:\.|\[\.\])\d{1,3}+){3}(?!\d)",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?!\w)",
    ],
    "card": [
        r"(?<!\d)\d{13,19}+(?!\d)",
        r"(?<!\d)\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)",
    ],
    "phone": [
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)?\d{3,4}[ .-]?\d{4}(?!\d)",
        r"(?<![\d+])\+?\d{1,4}+(?:[ .-]\d{2,4}+(?!\d)){2,4}+",
    ],
}

# A text without these can't match the patterns of those kinds, and is spared their searches.
_PREFILTER_PATTERNS = {
    ("email",): r"@|[\[(](?:at|AT)| (?:dot|DOT) ",
    ("ip", "card", "phone"): "[0-9]",
}

# Words that announce personal data of each kind, or a number that is none, in English, Spanish, French and German.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "login from", "servidor", "serveur"),
    "card": ("card", "visa", "mastercard", "amex", "tarjeta", "carte", "kreditkarte"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "whatsapp",
        "teléfono",
        "téléphone",
        "telefon",
    ),
    "release": ("version", "release", "build", "firmware", "section", "versión"),
    "reference": (
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "ref",
        "id",
        "pedido",
        "commande",
        "rechnung",
    ),
}
# What follows a quantity.
UNITS = ("usd", "eur", "mxn", "km", "kg", "ms", "bytes", "people", "views")
# The commonest top-level domains.
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "uk",
    "de",
    "fr",
    "es",
    "mx",
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, in log n passes; appending one by one would copy n²."""

    def widen(so_far: Column, doubling: Column) -> Column:
        reach = call_function("shiftleft", lit(1), doubling)
        return transform(
            so_far,
            lambda own, i: when(i >= reach, combine(own, so_far[i - reach])).otherwise(
                own
            ),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, widen
        )

    return let(values, scan)


def _locate_matches(values: Column, gaps: Column, kind: Column) -> Column:
    """One pattern's matches with their places, which follow from the lengths of the ``gaps`` around them."""
    reach = lit(CONTEXT_CHARACTERS)

    def match(end: Column, i: Column) -> Column:
        return struct(
            (end - length(values[i])).alias("begin"),
            end.alias("end"),
            kind.alias("kind"),
            values[i].alias("value"),
            right(concat_ws("", get(values, i - 1), gaps[i]), reach).alias("before"),
            left(concat_ws("", gaps[i + 1], get(values, i + 1)), reach).alias("after"),
        )

    lengths = transform(
        values, lambda value, i: (length(gaps[i]) + length(value)).cast("long")
    )
    return transform(prefix_scan(lengths, add), match)


def _find_matches(text: Column, patterns: Mapping[str, Sequence[str]]) -> Column:
    """Each pattern's leftmost matches: ``begin`` and ``end`` in code points, ``kind``, ``value`` and its context."""

    def search(kinds: Sequence[str]) -> Column:
        names, searched = zip(
            *((kind, pattern) for kind in kinds for pattern in patterns[kind])
        )

        def locate(found: Column) -> Column:
            gaps = (
                when(size(found[n]) > 0, split(text, pattern))
                for n, pattern in enumerate(searched)
            )
            return flatten(
                transform(
                    array(*gaps),
                    lambda own, n: _locate_matches(found[n], own, lit([*names])[n]),
                )
            )

        return let(
            array(*(regexp_extract_all(text, lit(pattern), 0) for pattern in searched)),
            locate,
        )

    return concat(
        *(
            when(text.rlike(hint), search(kinds)).otherwise(array())
            for kinds, hint in _PREFILTER_PATTERNS.items()
        )
    )


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Luhn's sum of a short string of digits, modulo ten: zero if its check digit is right."""

    def step(total: Column, from_right: Column) -> Column:
        value = (F.ascii(substr(digits, -from_right, lit(1))) - ord("0")) * (
            2 - from_right % 2
        )
        return total + when(value > 9, value - 9).otherwise(value)

    return aggregate(sequence(lit(1), length(digits)), lit(0), step) % 10


def _is_valid(match: Column) -> Column:
    """The check that a standard form of the match's kind must pass."""
    kind, value = match["kind"], match["value"]
    # A number above 255, whatever zeros lead it.
    too_large = r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
    return let(
        extract_digits(value),
        lambda digits: when(kind == "ip", ~value.rlike(too_large))
        .when(
            kind == "card",
            length(digits).between(14, 19) & (luhn_remainder(digits) == 0),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True),
    )


def find_base_matches(text: Column) -> Column:
    """The standard forms that pass their checks. A match that fails is dropped, and not searched again in parts."""
    return F.filter(_find_matches(text, BASE_PATTERNS), _is_valid)


def find_candidates(text: Column) -> Column:
    """All that the generators propose."""
    return _find_matches(text, CANDIDATE_PATTERNS)


def _build_keyword_pattern(words: Sequence[str]) -> str:
    return rf"(?iU:\b(?:{'|'.join(words)})\b)"


def features(candidate: Column) -> Column:
    """An array of small whole numbers that describe a candidate's format and the text on either side."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def announced(topic: str) -> Column:
        return before.rlike(
            rf"{_build_keyword_pattern(CONTEXT_KEYWORDS[topic])}[^\d\n]{{0,12}}\z"
        )

    number = array_position(lit([*PII_KINDS]), kind).cast("int")
    form = {
        "kind": number,
        "length": length(value),
        "digits": count(r"\d"),
        "groups": count(r"\d+"),
        "first_group": length(regexp_extract(value, r"\d+", 0)),
        "last_group": length(regexp_extract(value, r"\d+\z", 0)),
        "spaces": count(" "),
        "dashes": count("-"),
        "dots": count(r"\."),
        "colons": count(":"),
        "elided": value.contains("::"),
        "international": value.startswith("+"),
        "trunk_prefix": value.startswith("0"),
        "brackets": value.rlike(r"[\[(]"),
        "holds_a_year": value.rlike(r"\A(?:19|20)\d\d\b|\b(?:19|20)\d\d\z"),
        "known_domain": value.rlike(rf"{_build_keyword_pattern(_TOP_LEVEL_DOMAINS)}\z"),
        "passes_check": _is_valid(candidate),
    }
    context = {
        "own_cue": element_at(array(*map(announced, PII_KINDS)), number),
        "release_cue": announced("release"),
        "reference_cue": announced("reference"),
        "joined_before": before.rlike(r"(?:[\p{L}\d_]|\w[.,:/-])\z"),
        "joined_after": after.rlike(r"\A(?:[\p{L}\d_]|[.,:/-]\w)"),
        "number_before": before.rlike(r"[\d)] \z"),
        "number_after": after.rlike(r"\A \d"),
        "priced": before.rlike(r"\p{Sc}\z"),
        "measured": after.rlike(rf"\A ?{_build_keyword_pattern(UNITS)}"),
    }
    return array(*(feature.cast("int") for feature in (form | context).values()))
