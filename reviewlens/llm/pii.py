"""Replace PII with keyed surrogates, using native Spark expressions.

``entities`` defines the detection rules and ``surrogates`` generates replacement values. This
module assigns a unique surrogate to every entity in the corpus and rewrites the texts. Documents
without PII are neither materialized nor shuffled.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm import surrogates
from reviewlens.llm.entities import (
    BIRTH_DATE,
    NAME,
    parse_mention,
    has_entity,
    mention_pattern,
)
from reviewlens.llm.frames import (
    broadcast_if_small,
    get_stashed_columns,
    restore_input_columns,
    stash_input_columns,
    text_column,
)
from reviewlens.sources.scratch import materialize_as_table

_SPANS_SCHEMA = "array<struct<start long, length int, kind string>>"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII throughout each ``text`` and add the ``spans`` of the surrogates.

    Names, street and email addresses, birth dates, phone, card, bank and national ID numbers,
    network addresses and secrets keep their kind, format, script and gender. Entities map
    one-to-one to surrogates across the corpus, regardless of how a number or date is punctuated.
    Except for given names and birth dates, which are permuted, no surrogate matches a real value
    in the corpus. Spans use zero-based code point offsets into the rewritten text. Values derived
    from ``key`` appear in query plans, so event logs are as sensitive as the key itself.

    Null, empty and PII-free texts are returned unchanged with no spans. IDs are unused, so null IDs
    are safe and duplicate rows are kept, with identical texts. Empty input gives empty output.
    """
    has_pii = has_entity(text_column())
    df = stash_input_columns(docs, text="text")
    df = df.drop(get_stashed_columns(df)[docs.columns.index("text")])
    clean_docs = df.where(~has_pii).withColumn("spans", F.array().cast(_SPANS_SCHEMA))
    pii_docs = df.where(has_pii).withColumn("serial", F.monotonically_increasing_id())
    pii_docs = materialize_as_table(pii_docs)
    segments = materialize_as_table(_split_into_segments(pii_docs))
    mapping = assign_surrogates(
        segments.where("value IS NOT NULL").select("kind", "entity"), key
    )
    mapping = broadcast_if_small(mapping, 2 * F.octet_length("surrogate") + 64)
    rewritten = (
        pii_docs.drop("text")
        .join(_reassemble_texts(segments, mapping), "serial")
        .drop("serial")
    )
    return restore_input_columns(clean_docs.unionByName(rewritten), "text", "spans")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and canonical ``entity``.

    Each entity's candidate is rejected if it collides with a real value or an assigned surrogate.
    When entities share a candidate, the one that sorts first gets it. Unassigned entities retry.
    """
    kind, entity = F.col("kind"), F.col("entity")
    permuted = F.when(kind == NAME, surrogates.given_name_surrogate(key, entity))
    permuted = permuted.when(
        kind == BIRTH_DATE, surrogates.birth_date_surrogate(key, entity)
    )
    originals = materialize_as_table(
        entities.distinct().withColumn("surrogate", permuted)
    )
    assigned = originals.where("surrogate IS NOT NULL")
    pending = originals.where("surrogate IS NULL")
    for attempt in count():
        if pending.isEmpty():
            return assigned
        seed = surrogates.keyed_seed(key, kind, F.lit(attempt), entity)
        seeded = pending.withColumn("seed", seed)
        candidate = surrogates.generate_candidate(
            key, kind, entity, F.col("seed"), attempt
        )
        candidates = materialize_as_table(
            seeded.select(kind, entity, candidate.alias("surrogate"))
        )
        # The empty-string sentinel sorts first, so reserved values are never assigned to an entity.
        reserved = originals.select(kind, F.lit(""), entity).union(
            assigned.select(kind, F.lit(""), "surrogate")
        )
        by_surrogate = candidates.union(reserved).groupBy("kind", "surrogate")
        owners = by_surrogate.agg(F.min(entity).alias("owner"))
        accepted = F.when(entity == F.col("owner"), F.col("surrogate")).alias(
            "surrogate"
        )
        resolved = candidates.join(owners, ["kind", "surrogate"]).select(
            kind, entity, accepted
        )
        resolved = materialize_as_table(resolved)
        assigned = assigned.union(resolved.where("surrogate IS NOT NULL"))
        pending = resolved.where("surrogate IS NULL")


def _split_into_segments(pii_docs: DataFrame) -> DataFrame:
    """Split each text after every PII value; a segment holds a value and the text ``before`` it."""
    text, pattern = F.col("text"), F.col("pattern")
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("mention"),
    )
    exploded = pii_docs.withColumn("pattern", mention_pattern(text)).select(
        "serial", F.posexplode(parts).alias("place", "part")
    )
    parsed = exploded.select(
        "*", F.inline(F.array(parse_mention(F.col("part.mention"))))
    )
    mention_prefix = F.expr("left(part.mention, length(part.mention) - length(value))")
    preceding_text = F.concat_ws("", "part.gap", mention_prefix).alias("before")
    entity = surrogates.canonicalize(F.col("kind"), F.col("value")).alias("entity")
    return parsed.select("serial", "place", preceding_text, "kind", "value", entity)


def _reassemble_texts(segments: DataFrame, mapping: DataFrame) -> DataFrame:
    replacement = surrogates.apply_original_format(
        F.col("kind"), F.col("value"), F.col("surrogate")
    )
    replaced = (
        segments.dropna(subset="value")
        .join(mapping, ["kind", "entity"])
        .withColumn("new", replacement)
    )
    trailing_segments = segments.where("value IS NULL").withColumn("new", F.lit(""))
    parts = replaced.unionByName(
        trailing_segments, allowMissingColumns=True
    ).selectExpr(
        "serial",
        "place",
        "kind",
        "concat(before, new) AS part",
        "length(new) AS length",
    )
    end_offset = F.sum(F.length("part")).over(
        Window.partitionBy("serial").orderBy("place")
    )
    span = F.when(F.col("length") > 0, F.struct("start", "length", "kind"))
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "part")))
    return (
        parts.withColumn("start", end_offset - F.col("length"))
        .groupBy("serial")
        .agg(
            F.array_join(sorted_parts["part"], "").alias("text"),
            F.sort_array(F.collect_list(span)).alias("spans"),
        )
    )
