"""Pseudonymize PII with realistic surrogates, so that texts stay natural and mentions of one entity stay linked.

Uses only the DataFrame API. Documents without a match pass through without a shuffle.
"""

import hashlib
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.frames import with_columns_evaluated_once
from quadrille.llm.entities import (
    ALPHANUMERIC,
    DATA_PATTERN,
    KINDS,
    NAME_KINDS,
    PERSON_PATTERN,
    WORD_END,
    WORD_START,
    KeyedRandom,
    split_characters,
    case_when,
    extract_name_roles,
)
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged

_ENTITY_KEYS = ["kind", "entity"]
_FORMATTED_KINDS = [kind.name for kind in KINDS if kind.separators_are_layout]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Return all rows with the PII in ``text`` replaced by surrogates and all other columns unchanged.

    Detects e-mail addresses, secrets, IP addresses, IBANs and card numbers with a valid check digit,
    national ids, phone numbers, and personal names in Latin, Cyrillic or Greek script. A surrogate preserves the
    kind, script, format and case of the mention; check digits are valid, and given names keep their gender.

    An entity maps to one surrogate throughout ``docs``, regardless of formatting. Once a name is detected, every
    occurrence of its words in that text is replaced. Surrogates are unique and never collide with an entity in
    ``docs``. They are derived from ``key``, so both the key and the query plans must be kept secret.

    Null texts and texts without PII are unchanged. No id column is required, and duplicate rows are preserved.
    """
    if not key:
        raise ValueError("the key must not be empty")
    may_contain_pii = F.nvl(F.col("text"), F.lit("")).rlike(
        f"{WORD_START}(?:{DATA_PATTERN}|{PERSON_PATTERN}){WORD_END}"
    )
    rows = docs.filter(may_contain_pii).select(
        F.struct("*").alias("row"), extract_name_roles(F.col("text")).alias("names")
    )
    matched_docs = Staged(
        rows.withColumn("serial", F.monotonically_increasing_id())
    ).frame
    mentions = Staged(
        _extract_mentions(matched_docs), kinds=F.concat_ws(" ", F.collect_set("kind"))
    )

    surrogates = assign_surrogates(
        mentions.frame.select(_ENTITY_KEYS).dropna(),
        key,
        mentions.metrics["kinds"].split(),
    )
    formatted = join_lookup(mentions.frame, surrogates, _ENTITY_KEYS, "left").select(
        "serial", "place", _format_surrogate().alias("new")
    )
    sorted_replacements = F.sort_array(F.collect_list(F.struct("place", "new")))["new"]
    replacements = Staged(
        formatted.groupBy("serial").agg(sorted_replacements.alias("replacements"))
    )

    text = _interleave(F.split("row.text", _mention_pattern()), F.col("replacements"))
    rewritten = matched_docs.join(replacements.join_side(), "serial", "left")
    rewritten = rewritten.select(
        F.col("row").withField("text", F.coalesce(text, "row.text")).alias("row")
    )
    return docs.filter(~may_contain_pii).union(rewritten.select("row.*"))


def assign_surrogates(entities: DataFrame, key: str, kinds: list[str]) -> Staged:
    """Assign each distinct ``kind, entity`` of the given kinds a unique ``surrogate`` that matches no real entity.

    Each attempt generates one candidate per unassigned entity. Candidates already in use are rejected, and the
    smallest entity wins a collision. The rest retry with a growing candidate space until all are assigned.
    """
    distinct_entities = pending = Staged(entities.distinct())
    if not distinct_entities.rows:
        return distinct_entities.select("*", "entity AS surrogate")
    used_values = distinct_entities.frame.selectExpr("entity AS surrogate")
    assignments = []
    selected_kinds = [kind for kind in (*KINDS, *NAME_KINDS) if kind.name in kinds]
    for attempt in count():
        seeded = with_columns_evaluated_once(
            pending.frame,
            seed=_hmac(key, F.concat_ws("\n", F.lit(str(attempt)), *_ENTITY_KEYS)),
        )
        rng = KeyedRandom(F.col("seed"), attempt)
        candidate = case_when(
            [
                (F.col("kind") == kind.name, kind.invent(F.col("entity"), rng))
                for kind in selected_kinds
            ]
        )
        candidates = Staged(
            seeded.select(
                F.struct(*_ENTITY_KEYS).alias("claimant"), candidate.alias("surrogate")
            )
        )
        deduplicated = candidates.frame.groupBy("surrogate").agg(
            F.min("claimant").alias("winner")
        )
        assignments.append(
            Staged(
                deduplicated.join(used_values, "surrogate", "anti").select(
                    "winner.*", "surrogate"
                )
            ).replacing(candidates)
        )
        if assignments[-1].rows == pending.rows:
            break
        pending = Staged(
            pending.frame.join(assignments[-1].join_side(), _ENTITY_KEYS, "anti")
        )
        used_values = used_values.union(assignments[-1].frame.select("surrogate"))
    return (
        assignments[0]
        if attempt == 0
        else Staged(reduce(DataFrame.union, (table.frame for table in assignments)))
    )


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _mention_pattern() -> Column:
    """Build a per-row regex matching ``DATA_PATTERN`` and any detected name words, as written or in upper case."""
    words = F.flatten(
        F.transform("names.word", lambda word: F.array(word, F.upper(word)))
    )
    return F.concat(
        F.concat_ws("|", F.lit(f"{WORD_START}(?:{DATA_PATTERN}"), words),
        F.lit(f"){WORD_END}"),
    )


def _extract_mentions(matched_docs: DataFrame) -> DataFrame:
    """Return ``serial, place, prefix, body, kind, entity`` per mention; ``entity`` is null if validation fails."""
    matches = F.posexplode(
        F.regexp_extract_all("row.text", _mention_pattern(), 0)
    ).alias("place", "mention")
    mention = F.col("mention")
    kind_col = F.col("kind")
    name_kind = F.get(
        F.filter("names", lambda name: F.upper(name["word"]) == F.upper(mention)), 0
    )["kind"]
    detected_kind = case_when(
        [(mention.rlike(f"^(?:{kind.pattern})$"), F.lit(kind.name)) for kind in KINDS],
        name_kind,
    )
    classified = with_columns_evaluated_once(
        matched_docs.select("serial", "names", matches), kind=detected_kind
    )

    prefixed_kinds = [kind for kind in KINDS if kind.prefix]
    prefixes = [
        (kind_col == kind.name, F.regexp_extract(mention, f"^(?:{kind.prefix})", 0))
        for kind in prefixed_kinds
    ]
    with_prefix = with_columns_evaluated_once(
        classified, prefix=case_when(prefixes, F.lit(""))
    )
    body = F.substr(mention, F.length("prefix") + 1)
    entity = F.when(
        kind_col.isin(_FORMATTED_KINDS), F.regexp_replace(body, r"[^\p{L}\p{N}]", "")
    ).otherwise(body)
    checks = [
        (kind_col == kind.name, kind.valid(F.col("entity")))
        for kind in KINDS
        if kind.valid
    ]
    validated_entity = F.when(case_when(checks, F.lit(True)), F.col("entity")).alias(
        "entity"
    )
    normalized = with_columns_evaluated_once(
        with_prefix, body=body, entity=F.lower(entity)
    )
    return normalized.select(
        "serial", "place", "prefix", "body", "kind", validated_entity
    )


def _format_surrogate() -> Column:
    """Apply the mention's prefix, separators and case to its surrogate, or keep the mention if it has no surrogate."""
    body = F.col("body")
    surrogate = F.col("surrogate")
    with_separators = _interleave(
        F.split(body, ALPHANUMERIC), split_characters(surrogate)
    )
    formatted = F.when(F.col("kind").isin(_FORMATTED_KINDS), with_separators).otherwise(
        surrogate
    )

    def match_case(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    case_rules = [
        (body == F.lower(body), formatted),
        (body == F.upper(body), F.upper(formatted)),
        (F.col("kind").endswith("_name"), F.initcap(formatted)),
    ]
    mixed_case = F.array_join(
        F.zip_with(split_characters(formatted), split_characters(body), match_case), ""
    )
    return F.concat("prefix", F.coalesce(case_when(case_rules, mixed_case), body))


def _interleave(segments: Column, insertions: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            insertions,
            lambda segment, insertion: F.concat_ws("", segment, insertion),
        ),
        "",
    )
