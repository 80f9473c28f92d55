"""Detect person names from token patterns and context, entirely in the JVM.

A *run* is a short sequence of capitalised words. Common words such as "Later" split a run into
groups. A group is classified as a person if it follows a title, or if it has two to four names and
is not adjacent to a word such as "University" or "Street". Its last name is the family name. A
known given name is optional extra evidence, and also allows all-caps names. Two unknown words need
a context cue such as "said" only at the start of a sentence, where any word is capitalised.

Once a person is detected, every other occurrence of their names in the same text also counts as a
mention, unless the name is ambiguous, like "May". These occurrences are found by grouping words
rather than rescanning the text, so the cost depends only on the number of words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from oddsmill.llm import names

MAX_RUN_WORDS = 12

# Matches every run that could be a person name: a word followed by another, or two initials.
MULTI_WORD_PATTERN = r"[^ .]{2}[ .]|[ .][^ .]\."

# Each word class is encoded as one letter, so that a run's shape can be matched with a regex.
_TITLE, _INITIAL, _PARTICLE, _ORDINARY, _IMPERSONAL, _KNOWN, _CAPITALS, _NAME = (
    "TIPOXKCN"
)
_IN_GROUP = f"[{_INITIAL}{_PARTICLE}{_KNOWN}{_CAPITALS}{_NAME}]"
_ANY_NAME = f"[{_KNOWN}{_CAPITALS}{_NAME}]"

_GENDERS = ("female", "male")
_WORD_PATTERN = r"[^ .]+"


def _any_of(*word_lists: str) -> str:
    return f"(?:{'|'.join(word for words in word_lists for word in words.split())})"


def run_pattern(unless: str = "(?!)") -> str:
    """Build the regex for a run, stopping before anything that matches ``unless``."""
    title = _any_of(*names.TITLES.values())
    word = r"(?:[OD]['’])?\p{Lu}[\p{L}\p{M}]{0,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+){0,2}"
    abbreviation_dot = rf"(?<=(?<!\p{{L}})(?:\p{{Lu}}|{title}))\. ?"
    separator = rf"(?: (?:{_any_of(names.PARTICLES)} ){{0,2}}|(?=\.){abbreviation_dot})"
    lowercase_title = _any_of(
        *filter(str.islower, " ".join(names.TITLES.values()).split())
    )
    known_word = _any_of(*names.TITLES.values(), *map(_given_names, _GENDERS))
    after_sentence = rf"(?<=[.!?]\s{{1,3}})(?!{known_word} )"
    sentence_opener = (
        rf"{after_sentence}{word}(?= (?>{word})(?!{names.PERSON_CONTEXT_PATTERN}))"
    )
    run = rf"{word}(?:{separator}(?=\p{{Lu}})(?!{unless}){word}){{0,{MAX_RUN_WORDS}}}"
    return rf"(?:(?=\p{{Lu}}){sentence_opener}|(?:{lowercase_title} )?{run})"


def explode_name_words(runs: DataFrame) -> DataFrame:
    """Explode runs (``text_key``, ``place``, ``written``) into one row per word.

    ``body`` is the word, ``slot`` its index in the run and ``before`` the preceding separator.
    ``role`` is ``family``, ``female family`` or a given name's gender, and NULL if the word is not
    part of a person name. ``evidence`` ranks the confidence in the gender.
    """
    words = regexp_extract_all("written", lit(_WORD_PATTERN), 0)
    runs_with_shape = runs.withColumn("words", words).withColumn(
        "shape", concat_ws("", transform("words", _classify_word))
    )
    slot, shape = col("slot"), col("shape")
    exploded = runs_with_shape.select(
        "*", posexplode("words").alias("slot", "body")
    ).withColumns(
        {
            "before": get(split("written", _WORD_PATTERN), slot),
            "own": shape.substr(slot + 1, lit(1)),
            # The group's shape on each side of this word, including the boundary word.
            "left": regexp_extract(
                left(shape, slot), f"({_TITLE}+|.?){_IN_GROUP}*$", 0
            ),
            "right": regexp_extract(substr(shape, slot + 2), f"^{_IN_GROUP}*.?", 0),
        }
    )
    classified = exploded.withColumn(
        "named", when(_is_person_name_part(), _infer_name_role())
    )
    role_in_text = F.max("named").over(Window.partitionBy("text_key", lower("body")))
    is_ambiguous = lower("body").isin(names.AMBIGUOUS_NAMES.lower().split())
    resolved_role = coalesce("named", when(~is_ambiguous, role_in_text)).alias("named")
    columns = "text_key", "place", "slot", "before", "body"
    return classified.select(*columns, resolved_role).select(*columns, "named.*")


def _classify_word(word: Column) -> Column:
    """Classify one of a run's ``words``. An unknown word repeated in the run is not a name."""

    def is_one_of(*word_lists: str) -> Column:
        return lower(word).isin(" ".join(word_lists).lower().split())

    return (
        when(is_one_of(*names.TITLES.values()), _TITLE)
        .when(word.isin(names.PARTICLES.split()), _PARTICLE)
        .when(word.rlike("^[A-ZА-ЯΑ-Ω]$"), _INITIAL)
        .when(is_one_of(*map(_given_names, _GENDERS)), _KNOWN)
        .when(
            is_one_of(names.COMMON_WORDS) | word.rlike(names.COMMON_WORD_ENDING),
            _ORDINARY,
        )
        .when(
            is_one_of(names.NON_PERSON_WORDS) | word.rlike(names.NON_PERSON_ENDING),
            _IMPERSONAL,
        )
        .when(word == upper(word), _CAPITALS)
        .when(size(array_remove("words", word)) < size("words") - 1, _ORDINARY)
        .otherwise(_NAME)
    )


def _is_person_name_part() -> Column:
    group = concat("left", "own", "right")
    name_count = regexp_count(group, lit(_ANY_NAME))
    # A sentence may end in a single capital letter, so a lone name needs two preceding initials.
    has_initials = col("left").endswith(2 * _INITIAL) & col("before").startswith(".")
    has_name_shape = (name_count.between(2, 4) | has_initials) & ~group.rlike(
        f"[{_CAPITALS}{_IMPERSONAL}]"
    )
    # Particles also join common nouns, as in "Teil der Stadt".
    is_unambiguous = ~group.contains(_PARTICLE) | col("written").rlike(
        names.UNAMBIGUOUS_PARTICLE
    )
    has_known_name = group.rlike(f"{_KNOWN}{_IN_GROUP}*{_ANY_NAME}")
    has_title = col("left").startswith(_TITLE)
    return col("own").rlike(_ANY_NAME) & (
        has_title | has_known_name | (has_name_shape & is_unambiguous)
    )


def _infer_name_role() -> Column:
    """Infer ``evidence`` and ``role``, taking gender from name lists, then title, then suffix."""
    leading_word = get("words", col("slot") - length("left"))
    title_gender = coalesce(
        *(when(leading_word.isin(names.TITLES[g].split()), g) for g in _GENDERS)
    )
    # Strip the final vowel so that a Russian name matches in every grammatical case.
    stem = regexp_replace(lower("body"), names.CASE_ENDING, "")
    lookup_gender = coalesce(
        *(when(stem.isin(_given_name_stems(gender)), gender) for gender in _GENDERS)
    )
    suffix_gender = when(lower("body").rlike(names.FEMALE_ENDING), "female").otherwise(
        "male"
    )

    is_given_name = col("right").rlike(f"^{_IN_GROUP}*{_ANY_NAME}")
    is_female_family = lower("body").rlike(names.FEMALE_FAMILY_ENDING)
    family_role = when(is_female_family, "female family").otherwise("family")
    role = when(
        is_given_name, coalesce(lookup_gender, title_gender, suffix_gender)
    ).otherwise(family_role)
    evidence = (
        when(lookup_gender.isNotNull(), 2)
        .when(title_gender.isNotNull(), 1)
        .otherwise(0)
    )
    return struct(evidence.alias("evidence"), role.alias("role"))


def _given_names(gender: str) -> str:
    common_names = (script.common[gender] for script in names.SCRIPTS.values())
    return " ".join([*common_names, names.GENDER_ENDING_EXCEPTIONS[gender]])


def _given_name_stems(gender: str) -> list[str]:
    return [
        re.sub(names.CASE_ENDING, "", name)
        for name in _given_names(gender).lower().split()
    ]
