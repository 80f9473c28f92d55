"""Replace personal data (PII) with surrogates, using DataFrame functions only.

Names, e-mail addresses, phone, card, account and social security numbers, IP addresses and
secrets are replaced by synthetic values of the same kind, so the text still reads naturally. Each
entity maps to one surrogate across the corpus, regardless of formatting. No two entities share a
surrogate, and no surrogate collides with a real value found anywhere in the corpus.

Texts are scanned once, and those with mentions are scanned again to apply the replacements. The
mentions are shuffled. If the surrogate lookup is too large to broadcast, the texts with mentions
are shuffled too. Above about 16 million such texts, all texts are shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    flatten,
    isnull,
    lag,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from oddsmill.llm.entities import MENTION_PATTERN, parse_mention, identity, is_run
from oddsmill.llm.people import MULTI_WORD_PATTERN, explode_name_words
from oddsmill.llm.surrogates import (
    interleave,
    keyed_seed,
    propose_surrogate,
    format_surrogate,
)
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import new_scratch_folder, scratch_scope, stage

# A word used as both a given name and a family name counts as two entities.
_ENTITY_KEY_COLUMNS = ("kind", "value", "role")


def replace_personal_data(
    docs: DataFrame, secret_key: str, count_as: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, optionally counting them in column ``count_as``.

    NULL, empty and PII-free texts are unchanged. All rows and all other columns are preserved,
    whatever their names, and empty input gives empty output. Identical texts give identical
    results, as do reruns with the same key and corpus. Long texts are scanned in full.
    The secret key appears in the query plan, so treat the event log as equally sensitive. The
    original values are staged in the shared folder and deleted before this function returns.
    """
    lookup = _build_replacement_lookup(docs, secret_key)
    keyed_docs = docs.select(struct("*").alias("row"), _text_key().alias("text_key"))
    salted = keyed_docs.withColumn("salt", xxhash64(to_json(_with_text(lit("")))))
    text = col("row.text")
    surrogates = col("surrogates")
    replacements = flatten(transform(surrogates, _expand_sparse_replacement))
    updated_matches = zip_with(
        replacements, _extract_matches(text), lambda new, old: coalesce(new, old)
    )
    updated_text = interleave(split(text, MENTION_PATTERN), updated_matches)
    row = _with_text(when(surrogates.isNull(), text).otherwise(updated_text))
    if count_as:
        row = row.withField(count_as, coalesce("replaced", lit(0)))
    joined = lookup.attach_to_few(salted, spread_by="salt")
    return joined.select(row.alias("row")).select("row.*")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention in each distinct text, with its ``kind``, ``value`` and ``role``.

    ``text_key`` is the text's SHA-256. ``place`` and ``slot`` order the mentions within a text.
    """
    return _pieces(docs).filter(col("role").isNotNull())


def assign_surrogates(entities: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind``, ``value`` and, for names, ``role``.

    Each round generates a candidate for every unassigned entity. Candidates that match a real value
    or an assigned surrogate are rejected. If candidates collide, the smallest entity key wins.
    """
    seed = keyed_seed(secret_key, col("kind"), col("value"))
    pending = stage(entities.fillna("", ["role"]).withColumn("seed", seed))
    reserved = pending.select("kind", col("value").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidate = propose_surrogate(
            *map(col, ("seed", *_ENTITY_KEY_COLUMNS)), attempt
        ).alias("surrogate")
        candidates = pending.select(
            "kind", struct("value", "role").alias("claim"), candidate
        )
        accepted = stage(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("claim").alias("claim"),
                bool_or(isnull("claim")).alias("is_taken"),
            )
            .filter("not is_taken")
            .select("kind", "claim.*", "surrogate")
        )
        assignments.append(accepted)
        pending = stage(pending.join(accepted, list(_ENTITY_KEY_COLUMNS), "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(accepted.select("kind", "surrogate"))


def _extract_matches(text: Column) -> Column:
    return regexp_extract_all(text, lit(MENTION_PATTERN), 0)


def _expand_sparse_replacement(change: Column) -> Column:
    """Return an array with one NULL per skipped match, followed by the replacement text."""
    null_padding = array_repeat(lit(None).cast("string"), change["skipped"])
    return array_append(null_padding, change["written"])


def _pieces(docs: DataFrame) -> DataFrame:
    """Extract mentions, plus the remaining words of each run in texts that may name a person."""
    match_text = col("written")
    # Single capitalised words matter only if the text also has a run that could be a person name.
    has_long_run = exists(
        "all", lambda match: match.rlike(MULTI_WORD_PATTERN) & is_run(match)
    )
    matches = stage(
        docs.select(
            _text_key().alias("text_key"), _extract_matches(col("text")).alias("all")
        )
        .select("text_key", "all", has_long_run.alias("has_long_run"))
        .select(
            "text_key",
            "has_long_run",
            posexplode_outer("all").alias("place", "written"),
        )
        .filter(col("has_long_run") | ~is_run(match_text))
        .drop("has_long_run")
        .distinct()
    )
    structured_pii = matches.filter(~is_run(match_text)).select(
        "text_key", "place", parse_mention(match_text).alias("p")
    )
    name_words = explode_name_words(matches.filter(is_run(match_text)))
    segments = name_words.withColumns(
        {"kind": lit("name"), "after": lit("")}
    ).unionByName(
        structured_pii.selectExpr(
            "text_key", "place", "p.*", "0 AS slot", "0 AS evidence", "'' AS role"
        )
    )
    return segments.withColumn("value", identity(col("kind"), col("body")))


def _build_replacement_lookup(docs: DataFrame, secret_key: str) -> Lookup:
    """Map each text with mentions to its replacements and the match count skipped before each."""
    spark = docs.sparkSession
    output_dir = new_scratch_folder(spark, "surrogates")
    with scratch_scope(spark):
        # Resolve each given name to one gender across the corpus, using the strongest evidence.
        key_columns = ("kind", "value", "is_family")
        is_family = col("role").endswith("family")
        segments = stage(_pieces(docs).withColumn("is_family", is_family))
        best_role = F.max(struct("evidence", "role"))["role"].alias("role")
        entities = (
            segments.dropna(subset="role")
            .groupBy(*key_columns)
            .agg(best_role)
            .select(*_ENTITY_KEY_COLUMNS)
        )
        assignments = assign_surrogates(entities, secret_key).withColumn(
            "is_family", is_family
        )
        joined = Lookup(assignments.drop("role"), *key_columns).attach(
            segments, spread_by="text_key"
        )
        replacements = _collect_replacements_per_text(joined)
        replacements.write.parquet(output_dir.path)
    return Lookup(
        spark.read.schema(replacements.schema).parquet(output_dir.pattern), "text_key"
    )


def _collect_replacements_per_text(segments: DataFrame) -> DataFrame:
    def collect_sorted(order_by: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]

    surrogate = col("surrogate")
    new_body = when(
        surrogate.isNotNull(), format_surrogate(col("kind"), col("body"), surrogate)
    )
    segment_text = concat("before", coalesce(new_body, "body"), "after")
    match_text = concat_ws("", collect_sorted("slot", segment_text))
    matches = segments.repartition("text_key").groupBy("text_key", "place")
    changed = matches.agg(
        match_text.alias("written"), F.count(surrogate).alias("n")
    ).filter("n > 0")
    prev_position = lag("place", default=-1).over(
        Window.partitionBy("text_key").orderBy("place")
    )
    gap_encoded = changed.withColumn("skipped", col("place") - prev_position - 1)
    return gap_encoded.groupBy("text_key").agg(
        collect_sorted("place", struct("skipped", "written")).alias("surrogates"),
        F.sum("n").cast("int").alias("replaced"),
    )


def _text_key() -> Column:
    return unhex(sha2("text", 256))


def _with_text(text: Column) -> Column:
    return col("row").withField("text", text)
