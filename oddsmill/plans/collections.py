"""Jobs that import and clean document collections and maintain their current versions."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oddsmill.operators.cleaning import clean_documents
from oddsmill.operators.identity import CURRENT_DOCS, latest_versions
from oddsmill.operators.versions import EVENT_VERSIONS, event_versions
from oddsmill.sources.scratch import scratch_scope
from oddsmill.sources.table import Part, Table, write_split
from oddsmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CleaningCounts:
    """Counts of ``source`` documents by outcome, plus the cleaned collection's total row count."""

    source: int
    kept: int
    excluded: int
    unreadable: int
    stored: int


def store_documents(docs: DataFrame, collection: Table, replace: bool = False) -> Part:
    """Overwrite a collection, or append only the documents whose ids are not already in it."""
    return (
        collection.replace(docs)
        if replace
        else collection.append(_filter_new_documents(collection, docs))
    )


def import_documents(
    docs: DataFrame, warehouse: Warehouse, replace: bool = False
) -> int:
    """Import external documents into ``raw_docs`` and return the number written."""
    with warehouse.log.run("import", replace=replace) as run:
        stored = store_documents(docs, warehouse.raw_docs, replace)
        warehouse.log.batch("raw", stored)
        run.records = stored.rows
    return run.records


def clean_collection(
    warehouse: Warehouse, strict: bool, replace: bool = True
) -> CleaningCounts:
    """Clean ``raw_docs`` into ``cleaned_docs``, quarantining unreadable documents.

    Replace mode overwrites the cleaned collection even if no documents pass. Append mode processes
    only documents that have not already been cleaned or quarantined.
    """
    cleaned = warehouse.cleaned_docs
    unreadable = warehouse.unreadable_docs
    with warehouse.log.run("cleaning", strict=strict, replace=replace) as run:
        docs = warehouse.raw_docs.read()
        if not replace:
            docs = _filter_new_documents(
                unreadable, _filter_new_documents(cleaned, docs)
            )
        source_count = docs.count()
        cleaned_part, unreadable_part = write_split(
            clean_documents(docs, strict),
            col("reason").isNull(),
            cleaned,
            unreadable,
            replace,
        )
        unreadable.commit(unreadable_part)
        cleaned.commit(cleaned_part)
        warehouse.log.batch("cleaned", cleaned_part)
        run.records = cleaned_part.rows
        counts = CleaningCounts(
            source=source_count,
            kept=cleaned_part.rows,
            excluded=source_count - cleaned_part.rows - unreadable_part.rows,
            unreadable=unreadable_part.rows,
            stored=cleaned_part.rows if replace else cleaned.read().count(),
        )
        warehouse.log.counts(run, **asdict(counts))
    return counts


def clean_delivery(docs: DataFrame, warehouse: Warehouse, idempotency_key: str) -> Part:
    """Clean a batch and append it to ``cleaned_docs``, at most once per ``idempotency_key``."""
    cleaned = warehouse.cleaned_docs
    unreadable = warehouse.unreadable_docs
    with warehouse.log.run("cleaning", strict=False, replace=False) as run:
        cleaned_part, unreadable_part = write_split(
            clean_documents(docs, strict=False),
            col("reason").isNull(),
            cleaned,
            unreadable,
        )
        unreadable.commit(unreadable_part, idempotency_key)
        stored = cleaned.commit(cleaned_part, idempotency_key)
        warehouse.log.batch("cleaned", stored, idempotency_key)
        run.records = stored.rows
    return stored


def store_change_history(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``event_history`` with versions derived from the raw documents, and return it."""
    history = warehouse.table("event_history", EVENT_VERSIONS)
    with scratch_scope(warehouse.spark):
        return history.replace(event_versions(warehouse.raw_docs.read())).read()


def store_current_documents(warehouse: Warehouse) -> DataFrame:
    """Overwrite ``current_docs`` with the latest raw document for each event, and return it."""
    current = warehouse.table("current_docs", CURRENT_DOCS)
    return current.replace(latest_versions(warehouse.raw_docs.read())).read()


def _filter_new_documents(collection: Table, docs: DataFrame) -> DataFrame:
    return docs.join(collection.read(), "doc_id", "left_anti")
