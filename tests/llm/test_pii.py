"""Tests for replacing PII with surrogates. All names, numbers and credentials are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from oddsmill.llm import queries
from oddsmill.llm.names import SCRIPTS
from oddsmill.llm.pii import assign_surrogates, find_mentions, replace_personal_data
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

# Case name -> (input text, regex that the output must match).
CASES = {
    "email": (
        "Mail jo.42@mail7.example.com.",
        r"Mail [a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com\.",
    ),
    "loud email": (
        "JO.42@MAIL7.EXAMPLE.COM!!",
        r"[A-Z]{2}\.\d\d@[A-Z]{4}\d\.[A-Z]{7}\.COM!!",
    ),
    "russian email": ("иван@почта.рф", r"[а-я]{4}@[а-я]{5}\.рф"),
    "phone": ("Call +1 (017) 555-7713 now", r"Call \+1 \(\d{3}\) \d{3}-\d{4} now"),
    "same phone": ("017.555.7713", r"\d{3}\.\d{3}\.\d{4}"),
    "foreign phone": ("+49 30 5550123", r"\+49 \d\d \d{7}"),
    "card": ("4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
    "same card": ("4111111111111111", r"4\d{15}"),
    "iban": ("DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
    "ssn": ("078-05-1120", r"\d{3}-\d\d-\d{4}"),
    "ipv4": ("203.0.113.77", r"\d{3}\.\d\.\d{3}\.\d\d"),
    "ipv6": ("2001:db8::8a2e:370", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}"),
    "token": ('token = "04dbebab91ab85687d33"', r'token = "[0-9a-f]{20}"'),
    "neighbours": (
        "+1 (017) 555-0000 97.51.17.173",
        r"\+1 \(\d{3}\) \d{3}-\d{4} [\d.]{12}",
    ),
    "woman": (
        "Anna Quill wrote. Later QUILL and Anna left.",
        r"(\w+) \w+ wrote\. Later [A-Z]+ and \1 left\.",
    ),
    "man": ("Mr. Zoltan Quill", r"Mr\. [A-Z]\w+ [A-Z]\w+"),
    "russian woman": ("Ольга Петрова", r"[А-Я][а-я]+ [А-Я][а-я]+[вн]а"),
    "greek man": ("κύριος Νίκος Ζέρβας", r"κύριος [Α-Ω]\w+ς [Α-Ω]\w+ς"),
}

# Square brackets mark the spans that must be replaced. All other text must be unchanged.
ANNOTATED_TEXTS = [
    "We met [Kevin] [Brown], [Priya] [Sharma] and [Jessica] [Miller]. [Sharma]'s talk was first.",
    "Yesterday [John] F. [Kennedy] saw [JOHN] [SMITH] and J. R. [Tolkin].",
    "Dear [Robert] [Alan] [Whitfield], ask [Ludwig] van [Beeten] or Dr. [O'Neill].",
    "Мы видели [Ольгу] [Петрову].",
    "[Anna] [May] came. In May we left.",
    "Mr. [Thomas] agreed.",
    "It rained. [Tariq] [Mbeki] said so. Sunny Lisbon in spring.",
    "[Thomas] [Quill]",
    "password=[Abcdef12]^&*[tail99] or password: [hunter2]",
    'DB_PASSWORD="[correct] [horse]"; Authorization: Bearer [eyJhbGci0iJ].[c2VjcmV0]',
    "postgres://[admin]:[s3cretpass]@localhost/db",
    "Call [Ines] [Vogt] at [415 555 2671].",
]
INJECTED_PII_PATTERN = r"\S+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\w*\d\w{15,}|(?:\d+\.){3}\d+"
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 20_000),
    "Licensed under CC BY-NC 4.0. Version 1.2.3.4.5 came on 2026-03-15 at 12:30:45 for $1,234.56.",
    "The secret: patience. Paul said so. std::vector, 1700000000000 and a@b stay.",
    "In 2019 2020 2021 2022 it was 3.141592653589793.",
    "The Apache License, Creative Commons and Stanford University are in New York. A Cat sat.",
    "Ein Teil der Stadt. BUY CHEAP PILLS. Then I Left. Knock Knock.",
    "a." * 50_000,
    "1" * 50_000,
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    texts = [text for text, _ in CASES.values()] + PII_FREE_TEXTS
    texts += [re.sub(r"[][]", "", annotated) for annotated in ANNOTATED_TEXTS]
    result = collect_by_id(
        replace_personal_data(documents(spark, texts), "test key"), "text"
    )
    return {
        name: result[i]
        for i, name in enumerate(
            [*CASES, *range(len(PII_FREE_TEXTS)), *ANNOTATED_TEXTS]
        )
    }


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("case", CASES)
def test_replaces_value_and_preserves_format(replaced, case):
    text, pattern = CASES[case]
    assert replaced[case] != text and re.fullmatch(pattern, replaced[case])


@pytest.mark.parametrize("marked", ANNOTATED_TEXTS)
def test_replaces_exactly_the_annotated_spans(replaced, marked):
    parts = re.split(r"[][]", marked)
    match = re.fullmatch("(.+?)".join(map(re.escape, parts[::2])), replaced[marked])
    assert match, replaced[marked]
    assert not [old for new, old in zip(match.groups(), parts[1::2]) if new == old]


def test_detects_out_of_vocabulary_names_and_roles_in_large_document(spark):
    people = [(f"K{a}{b}", f"Z{b}{a}") for a in syllables(200) for b in syllables(100)]
    text = " and ".join(
        f"{given} {family}, or just {family}" for given, family in people
    )
    mentions = values(
        find_mentions(documents(spark, [text])), "place", "slot", "body", "role"
    )
    assert [row[2] for row in mentions] == [
        name for g, f in people for name in (g, f, f)
    ]
    assert [row[3] == "family" for row in mentions] == [False, True, True] * len(people)


def syllables(count: int) -> list[str]:
    return [v + c + w for v in "aeiou" for c in "bfgkmprv" for w in "aeiou"][:count]


def test_pii_free_texts_are_unchanged(replaced):
    assert [replaced[i] for i in range(len(PII_FREE_TEXTS))] == PII_FREE_TEXTS


def test_entity_variants_map_to_same_surrogate(replaced):
    assert replaced["loud email"][:-2].lower() == replaced["email"][5:-1]
    assert extract_digits(replaced["phone"])[1:] == extract_digits(
        replaced["same phone"]
    )
    assert extract_digits(replaced["card"]) == replaced["same card"]
    words = replaced["woman"].split()
    assert words[1] == words[4].title() == replaced["man"].split()[-1] != "Quill"
    assert "17.173" not in replaced["neighbours"]


def test_name_surrogates_preserve_gender(replaced):
    def matches_role(name: str, script: str, role: str) -> bool:
        lexicon = SCRIPTS[script]
        return name in lexicon.common[role].split() or name.endswith(
            (*lexicon.endings[role].split(),)
        )

    assert matches_role(replaced["woman"].split()[0], "Latin", "female")
    assert matches_role(replaced["man"].split()[1], "Latin", "male")
    assert matches_role(replaced["russian woman"].split()[0], "Cyrillic", "female")
    unlisted = replaced[ANNOTATED_TEXTS[0]].split()
    inflected = replaced[ANNOTATED_TEXTS[3]].split()
    assert matches_role(unlisted[2], "Latin", "male") and matches_role(
        unlisted[4], "Latin", "female"
    )
    assert matches_role(inflected[2], "Cyrillic", "female")
    assert matches_role(replaced["[Thomas] [Quill]"].split()[0], "Latin", "male")
    assert matches_role(replaced["Mr. [Thomas] agreed."].split()[1], "Latin", "family")


def test_check_digits_are_valid(replaced):
    card = [int(digit) for digit in reversed(replaced["same card"])]
    assert (sum(card[::2]) + sum(sum(divmod(2 * d, 10)) for d in card[1::2])) % 10 == 0
    iban = replaced["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    ipaddress.ip_address(replaced["ipv4"])


def test_surrogates_do_not_collide_in_small_value_space(spark):
    addresses = [("ipv4", ".".join(str(number)), None) for number in range(1111, 1700)]
    names = [("name", f"name{chr(97 + i)}", "female") for i in range(26)]
    entities_df = spark.createDataFrame(
        addresses + names, "kind string, value string, role string"
    )
    surrogates = collect_by_id(
        assign_surrogates(entities_df, "test key"), "surrogate", "value"
    )
    assert len(set(surrogates.values())) == len(surrogates) == len(addresses + names)
    assert not set(surrogates) & set(surrogates.values())


def test_surrogates_depend_on_key_and_other_columns_are_preserved(
    spark, as_if_large, replaced
):
    text = CASES["same card"][0]
    docs_df = documents(spark, [text, text, text, None], doc_id=[1, 1, None, 2])
    collision_df = docs_df.withColumns(
        {"surrogates": lit(1), "row": lit(2), "salt": lit(3)}
    )
    result_df = replace_personal_data(collision_df, "other key", count_as="n")
    assert result_df.columns == [*collision_df.columns, "n"]
    expected = [(None, 1, 1), (1, 1, 1), (1, 1, 1), (2, 0, 1)]
    assert values(result_df, "doc_id", "n", "surrogates") == expected
    (surrogate,) = set(values(result_df, "text")) - {None}
    assert surrogate not in (text, replaced["same card"])


def test_handles_empty_input(spark):
    assert replace_personal_data(documents(spark, []), "test key").isEmpty()


def test_surrogate_texts_replaces_all_pii_without_python_udfs(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.surrogate_texts(spark, data_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    masked_texts = collect_by_id(result_df, "text")
    for doc_id, text in collect_by_id(
        queries.read_table(spark, data_dir, "documents"), "text"
    ).items():
        pii_values = re.findall(INJECTED_PII_PATTERN, text)
        assert not any(value in masked_texts[doc_id] for value in pii_values)
        assert pii_values or masked_texts[doc_id] == text


def test_detects_secret_when_required_digit_follows_matched_span(spark):
    # These credentials are synthetic.
    texts = [
        "?token=abcdefghij&page=2",
        "password=klmnopqrst,7",
        "sk-abcdefghijklmnopq-1é",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row.kind for row in find_mentions(docs_df).collect()] == ["secret"] * 3
    query, setting, key = (
        row.text for row in sorted(replace_personal_data(docs_df, "k").collect())
    )
    assert re.fullmatch(r"\?token=[a-z]{10}&page=2", query)
    assert re.fullmatch(r"password=[a-z]{10},7", setting)
    assert re.fullmatch(r"sk-[a-z]{17}-1é", key)
    assert not {query, setting, key} & set(texts)
