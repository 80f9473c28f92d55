"""Regex-based PII detection that runs inside the JVM.

A *mention* is one occurrence of an entity. Its body is replaced, while any prefix or suffix, such
as a country code, is preserved. A single fixed pattern matches all entity formats, plus the runs
of capitalised words that ``people`` searches for names. Every quantifier is bounded or possessive,
so matching takes linear time on any input.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from oddsmill.llm.people import run_pattern


class EntityPattern(NamedTuple):
    """An entity format. ``guard`` must match at the body's start and may look past the mention."""

    kind: str
    before: str
    body: str
    after: str = ""
    guard: str = ""


ALPHANUMERIC = r"[\p{L}\p{N}]"

_START = f"(?<!{ALPHANUMERIC})"
_END = f"(?!{ALPHANUMERIC})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
_SECRET_KEY_PREFIX = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}"

# A secret ends at its closing quote, or else at whitespace, a delimiter or the next URL parameter.
_QUOTED_VALUE_GUARD = rf"(?=[^\"'\n]{{4,512}}+[\"'])(?=[^\"'\n]{{0,64}}{ALPHANUMERIC})"
_UNQUOTED_VALUE = r"[^\s\"',;&]++(?:&(?!\w{1,32}=)[^\s\"',;&]*+){0,16}+"
_SECRET_VALUE_GUARD = (
    r"(?=[^\s\"',;]{6})(?=[^\s\"',;&]{0,8}\w)(?:(?<=[\"'=])|(?=\S{0,64}\d))"
)

# A Luhn check would miss mistyped card numbers, so exclude only obvious false positives.
_NO_FRACTION_OR_YEARS = r"(?<!\d\.)(?!(?:1[5-9]|20)\d\d(?:[ -](?:1[5-9]|20)\d\d){3})"

# Formats for each entity type. If several match at the same position, the first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "secret",
        _SECRET_KEY_PREFIX + r"[\"']",
        r"[^\"'\n]{4,512}+",
        guard=_QUOTED_VALUE_GUARD,
    ),
    EntityPattern(
        "secret",
        _SECRET_KEY_PREFIX + r"[\"']?",
        _UNQUOTED_VALUE,
        guard=_SECRET_VALUE_GUARD,
    ),
    EntityPattern(
        "secret",
        "(?i:bearer|basic) ",
        r"[\w.~+/=-]{12,}+",
        guard=r"(?=[\w.~+/=-]{0,64}\d)",
    ),
    EntityPattern(
        "secret",
        "[a-z][a-z0-9+]{1,15}+://",
        r"[^\s:/@]{0,64}+:[^\s/@]{1,128}+",
        r"@[\w-]++",
    ),
    EntityPattern(
        "secret",
        "AKIA|gh[oprsu]_|sk-|xox[abprs]-",
        r"[\w-]{15,}\w",
        guard=r"(?=[\w-]{0,64}\d)",
    ),
    EntityPattern(
        "email",
        "",
        rf"{ALPHANUMERIC}[\p{{L}}\p{{N}}._%+-]{{0,63}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}",
        r"\p{L}{2,24}",
    ),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){2,6}(?: ?\d{1,3})?",
    ),
    EntityPattern(
        "card",
        "",
        r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        guard=rf"(?=\d){_NO_FRACTION_OR_YEARS}",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}|(?:{_IPV6_GROUP}:){{2,6}}(?::{_IPV6_GROUP}){{1,5}}",
    ),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", r"(?:\+?1 )?", r"[2-9]\d\d [2-9]\d\d \d{4}"),
    EntityPattern(
        "phone", r"\+\d{1,3}[ .-]|\+\d", r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
    ),
    EntityPattern("phone", "0", r"\d(?:[ .]\d\d){4}|\d{2,4}[ /]\d{3,4} ?\d{3,4}"),
)

_ANY_ENTITY_PATTERN = "|".join(
    f"(?:{spec.before}){spec.guard}(?:{spec.body})(?:{spec.after})"
    for spec in ENTITY_PATTERNS
)

MENTION_PATTERN = (
    f"{_START}(?:{_ANY_ENTITY_PATTERN}|{run_pattern(unless=_ANY_ENTITY_PATTERN)}){_END}"
)


def is_run(mention: Column) -> Column:
    """Check if a ``MENTION_PATTERN`` match is a run of capitalised words, not an entity format."""
    return mention.rlike(rf"^{run_pattern()}\z")


def parse_mention(mention: Column) -> Column:
    """Parse an entity mention into a struct of ``kind``, ``before``, ``body`` and ``after``."""

    def build_struct(kind: str, before: Column, body: Column, after: Column) -> Column:
        fields = before.alias("before"), body.alias("body"), after.alias("after")
        return struct(lit(kind).alias("kind"), *fields)

    def try_pattern(fallback: Column, spec: EntityPattern) -> Column:
        pattern = f"^({spec.before})({spec.body})({spec.after})$"
        groups = (regexp_extract(mention, pattern, group) for group in (1, 2, 3))
        return when(mention.rlike(pattern), build_struct(spec.kind, *groups)).otherwise(
            fallback
        )

    return reduce(
        try_pattern,
        reversed(ENTITY_PATTERNS),
        build_struct("secret", lit(""), mention, lit("")),
    )


def identity(kind: Column, body: Column) -> Column:
    """Return an entity's canonical key: its lowercase letters and digits. IPv4 is kept as is."""
    normalised = regexp_replace(lower(body), r"[^\p{L}\p{N}]", "")
    return when(kind == "ipv4", body).otherwise(normalised)
