"""Replace PII with surrogates that are consistent and unique across a corpus.

A surrogate is derived deterministically from a secret, the entity and an attempt number, so any
task can generate it. Spark checks all first attempts for collisions with each other and with real
values, and only the few entities that needed a retry are joined back to the texts.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.llm.batches import map_slices, make_text_udf
from regulars.llm.columns import ROW_KEY_TYPE, row_key, text_or_empty
from regulars.llm.entities import find_mentions
from regulars.llm.surrogates import apply_original_format, generate_surrogate
from regulars.operators.joins import lookup
from regulars.sources.scratch import materialize

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_ANONYMISED_SCHEMA = (
    "struct<text: string, entities: array<struct<kind: string, start: int, end: int>>>"
)


def anonymise(
    docs: DataFrame, secret: bytes, entities_column: str | None = None
) -> DataFrame:
    """Replace the PII that `entities` detects in `text` with surrogates, keeping rows and columns.

    An entity gets the same surrogate regardless of where it occurs or how it is formatted. No two
    entities share a surrogate, and no surrogate equals a real value in the corpus. If
    `entities_column` is given, it is set to each surrogate's `kind`, `start` and `end`, as
    character offsets into the new text.

    Texts without PII, including null and empty ones, are unchanged. Null and duplicate ids do not
    affect the result, and empty input produces empty output.
    """
    keyed_df = docs.select(
        row_key().alias("key"),
        text_or_empty().alias("text"),
        F.struct("*").alias("doc"),
    )
    schema = f"key {ROW_KEY_TYPE}, kind string, value string"
    mentions_df = materialize(
        map_slices(keyed_df.select("key", "text"), _extract_mentions, schema)
    )
    surrogates_df = assign_unique_surrogates(
        mentions_df.select("kind", "value").distinct(), secret
    )
    retried_df = materialize(
        surrogates_df.filter(F.col("attempt") > 0).drop("surrogate")
    )
    doc_retries_df = materialize(
        lookup(mentions_df, retried_df, ["kind", "value"], "inner")
        .groupBy("key")
        .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("retries"))
    )
    anonymise_udf = make_text_udf(
        partial(_anonymise_texts, secret=secret), _ANONYMISED_SCHEMA
    )
    anonymised_df = lookup(keyed_df.drop("text"), doc_retries_df, ["key"]).select(
        "doc", anonymise_udf(F.coalesce("doc.text", F.lit("")), "retries").alias("new")
    )
    doc = F.col("doc").withField("text", F.coalesce("new.text", "doc.text"))
    if entities_column:
        doc = doc.withField(entities_column, F.col("new.entities"))
    return anonymised_df.select(doc.alias("doc")).select("doc.*")


def derive_corpus_secret(docs: DataFrame) -> bytes:
    """Derive a deterministic secret from all original texts, for runs that do not supply one.

    It is only as hard to guess as all the PII combined, and it changes with the corpus. Supply
    your own secret for a small corpus, or to keep surrogates stable across dataset releases.
    """
    hashes = (
        F.xxhash64(F.lit(seed), text_or_empty()).cast("decimal(38)")
        for seed in range(2)
    )
    return str(tuple(docs.agg(*map(F.sum, hashes)).first())).encode()


def assign_unique_surrogates(entities_df: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct `kind` and `value` a unique `surrogate`, recording its `attempt`.

    On a collision, a real value takes precedence, then the earliest attempt, then the entity that
    sorts first. The remaining entities are retried.
    """
    reserved_df = entities_df.withColumns(
        {"attempt": F.lit(-1), "surrogate": F.col("value")}
    )
    precedence_window = Window.partitionBy("surrogate").orderBy(
        "attempt", "kind", "value"
    )
    pending_df, attempt = entities_df, 0
    while True:
        candidate_udf = make_text_udf(
            partial(_generate_candidate_surrogates, secret=secret, attempt=attempt),
            "string",
        )
        candidate_cols = {
            "attempt": F.lit(attempt),
            "surrogate": candidate_udf("value", "kind"),
        }
        candidates_df = pending_df.withColumns(candidate_cols)
        needs_retry = (F.row_number().over(precedence_window) > 1) & (
            F.col("attempt") == attempt
        )
        flagged_df = materialize(
            reserved_df.unionByName(candidates_df).withColumn("lost", needs_retry)
        )
        reserved_df = flagged_df.filter(~F.col("lost")).drop("lost")
        pending_df = flagged_df.filter("lost").select("kind", "value")
        attempt = attempt + 1
        if pending_df.isEmpty():
            return reserved_df.filter(F.col("attempt") >= 0)


def _extract_mentions(batch: pa.RecordBatch) -> pa.RecordBatch:
    mentions_by_row = find_mentions(batch["text"])
    rows = sorted(
        {
            (row_idx, m.kind, m.value)
            for row_idx, mentions in mentions_by_row.items()
            for m in mentions
        }
    )
    row_indices, kinds, values = zip(*rows) if rows else ((), (), ())
    return pa.record_batch(
        {
            "key": batch["key"].take(pa.array(row_indices, pa.int64())),
            "kind": pa.array(kinds, pa.string()),
            "value": pa.array(values, pa.string()),
        }
    )


def _generate_candidate_surrogates(
    values: pa.Array, kinds: pa.Array, secret: bytes, attempt: int
) -> pa.Array:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return pa.array(
        [generate_surrogate(secret, kind, value, attempt) for kind, value in entities]
    )


def _anonymise_texts(texts: pa.Array, retries: pa.Array, secret: bytes) -> pa.Array:
    """Replace PII in each text. Unchanged texts are null, to avoid sending them back to the JVM."""
    results = [{"text": None, "entities": []}] * len(texts)
    for row_idx, mentions in find_mentions(texts).items():
        text = texts[row_idx].as_py()
        attempts = {
            (r["kind"], r["value"]): r["attempt"]
            for r in retries[row_idx].as_py() or ()
        }
        parts, spans, prev_end, shift = [], [], 0, 0
        for start, end, kind, value in mentions:
            surrogate = generate_surrogate(
                secret, kind, value, attempts.get((kind, value), 0)
            )
            replacement = apply_original_format(text[start:end], kind, value, surrogate)
            parts += [text[prev_end:start], replacement]
            new_start = start + shift
            spans.append(
                {"kind": kind, "start": new_start, "end": new_start + len(replacement)}
            )
            prev_end = end
            shift = shift + len(replacement) - (end - start)
        results[row_idx] = {"text": "".join(parts) + text[prev_end:], "entities": spans}
    return pa.array(
        results, pa.struct({"text": pa.string(), "entities": pa.list_(_SPAN_TYPE)})
    )
