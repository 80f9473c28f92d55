"""Column expressions that generate keyed, format-preserving surrogates for entities.

A candidate depends only on the key, the entity and the attempt number. Digits map to digits, and
letters map to letters of the same script. Card numbers and IBANs get valid check digits, IPv4
addresses get valid octets, and names keep their script and gender.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    initcap,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from oddsmill.llm.entities import ALPHANUMERIC
from oddsmill.llm.names import SCRIPTS

# After this many attempts a format is considered exhausted, and each retry appends another digit.
FORMAT_PRESERVING_ATTEMPTS = 8

# Names are sampled from the lists for this many attempts, then generated from syllables.
NAME_LIST_ATTEMPTS = 2

_DIGITS = "0123456789"
_HEX_LETTERS = "abcdef"
_LATIN = "abcdefghijklmnopqrstuvwxyz"

# A contiguous Unicode range for each script, as (first letter, number of letters).
_OTHER_SCRIPTS = {
    "Cyrillic": ("а", 32),
    "Greek": ("α", 17),
    "Arabic": ("ب", 19),
    "Hebrew": ("א", 27),
    "Devanagari": ("क", 20),
    "Han": ("一", 64),
    "Hangul": ("가", 64),
}


def keyed_seed(key: str, kind: Column, value: Column) -> Column:
    """Derive the seed for an entity's surrogates. It cannot be computed without the key."""
    inner_hash = sha2(concat_ws("\x1f", lit(key), kind, value), 256)
    return sha2(concat(lit(key), inner_hash), 256)


def propose_surrogate(
    entity_seed: Column, kind: Column, value: Column, role: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate for ``value``, in the same normalized lowercase form."""
    seed = xxhash64(entity_seed, lit(attempt))
    randomized = _randomize_chars(seed, value, may_be_hex=kind.isin("secret", "ipv6"))
    candidate = (
        when(kind == "card", _with_luhn_digit(_preserve_prefix(value, randomized, 1)))
        .when(
            kind == "iban",
            _with_iban_check_digits(_preserve_prefix(value, randomized, 2)),
        )
        .when(
            kind == "ipv4",
            _generate_ipv4_address(
                seed, value, keep_widths=attempt < FORMAT_PRESERVING_ATTEMPTS // 2
            ),
        )
        .otherwise(randomized)
    )
    extra_digits = (
        _seeded_char(seed, -i, _DIGITS)
        for i in range(FORMAT_PRESERVING_ATTEMPTS, attempt + 1)
    )
    return when(kind == "name", _generate_name(seed, value, role, attempt)).otherwise(
        concat(candidate, *extra_digits)
    )


def format_surrogate(kind: Column, text: Column, surrogate: Column) -> Column:
    """Apply the separators and capitalization of the original ``text`` to the surrogate."""

    def match_case(original: Column, char: Column) -> Column:
        return when(original != lower(original), upper(char)).otherwise(char)

    chars = zip_with(
        regexp_extract_all(text, lit(ALPHANUMERIC), 0),
        _split_chars(surrogate),
        match_case,
    )
    name = when(text == upper(text), upper(surrogate)).otherwise(initcap(surrogate))
    return (
        when(kind == "name", name)
        .when(kind == "ipv4", surrogate)
        .otherwise(interleave(split(text, ALPHANUMERIC), chars))
    )


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two arrays into a string, starting with a separator."""
    return concat_ws("", zip_with(separators, values, lambda a, b: concat_ws("", a, b)))


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _seeded_int(seed: Column, position: Column | int, limit: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(limit)).cast("int")


def _seeded_char(
    seed: Column, position: Column | int, alphabet: Column | str
) -> Column:
    letters = lit(alphabet)
    return letters.substr(_seeded_int(seed, position, length(letters)) + 1, lit(1))


def _word(seed: Column, position: int, words: Column) -> Column:
    choices = split(words, " ")
    return get(choices, _seeded_int(seed, position, F.size(choices)))


def _randomize_chars(seed: Column, value: Column, may_be_hex: Column) -> Column:
    is_hex = may_be_hex & value.rlike("^[0-9a-f]+$")

    def replace_char(char: Column, position: Column) -> Column:
        alphabet = when(char.rlike(r"\p{N}"), _DIGITS).when(is_hex, _HEX_LETTERS)
        for script, (first, size) in _OTHER_SCRIPTS.items():
            letters = "".join(chr(ord(first) + offset) for offset in range(size))
            alphabet = alphabet.when(char.rlike(rf"\p{{Is{script}}}"), letters)
        return _seeded_char(seed, position, alphabet.otherwise(_LATIN))

    return concat_ws("", transform(_split_chars(value), replace_char))


def _preserve_prefix(value: Column, randomized: Column, prefix_len: int) -> Column:
    """Preserve the prefix of ``value``, which only identifies a card network or a country."""
    return concat(left(value, lit(prefix_len)), substr(randomized, lit(prefix_len + 1)))


def _with_luhn_digit(number: Column) -> Column:
    payload = regexp_replace(number, ".$", "")

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, _DIGITS, "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(_split_chars(reverse(payload)), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4_address(seed: Column, value: Column, keep_widths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_int(seed, position, 256)
        minimum = element_at(lit([1, 10, 100]), length(original))
        return minimum + _seeded_int(
            seed, position, least(minimum * 10, lit(255)) - minimum
        )

    return concat_ws(
        ".", transform(split(value, r"\."), generate_octet).cast("array<string>")
    )


def _generate_name(seed: Column, value: Column, role: Column, attempt: int) -> Column:
    def add_script_branch(fallback: Column | None, script_name: str) -> Column:
        script = SCRIPTS[script_name]
        by_role = script.common if attempt < NAME_LIST_ATTEMPTS else script.endings
        words = when(
            role == "female family", by_role.get("female family", by_role["family"])
        )
        for role_name, role_words in by_role.items():
            words = words.when(role == role_name, role_words)
        n_syllables = 0 if attempt < NAME_LIST_ATTEMPTS else attempt
        syllables = (
            _word(seed, i + 1, lit(script.syllables)) for i in range(n_syllables)
        )
        name = lower(concat(*syllables, _word(seed, 0, words)))
        if fallback is None:
            return name
        return when(value.rlike(rf"^\p{{Is{script_name}}}"), name).otherwise(fallback)

    return reduce(add_script_branch, SCRIPTS, None)
