"""Pseudonymize personal data (PII) with keyed surrogates of the same type, using only Spark SQL.

Each entity maps to one surrogate across the corpus, regardless of spelling, and no two entities
share a surrogate. Entities therefore remain distinguishable without revealing their identity.
"""

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    get,
    inline,
    lit,
    regexp_extract_all,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from shelflake.llm.entities import (
    FAMILY_NAME,
    STRUCTURED_ENTITY_TYPES,
    PLAIN_WORD,
    EntityType,
)
from shelflake.llm.names import GIVEN_NAMES, HONORIFICS
from shelflake.llm.steps import document_key, checkpoint_step
from shelflake.session import scratch_folder

GIVEN_NAME = "given_name"

_ENTITY_TYPES = [*STRUCTURED_ENTITY_TYPES, FAMILY_NAME]
# Caseless scripts often lack spaces too, so their letters may be directly adjacent to an entity.
_WORD_CHARACTER = r"[\p{LC}\d]"
_ANY_ENTITY = "|".join(kind.pattern for kind in _ENTITY_TYPES)
_CANDIDATE = (
    f"(?<!{_WORD_CHARACTER})(?!{PLAIN_WORD})(?:{_ANY_ENTITY})(?!{_WORD_CHARACTER})"
)
_WITHIN_NAME = r"^ (?:\p{Lu}\. |v[ao]n |de |da |di )?\z"
_AFTER_HONORIFIC = r"^\.? \z"
_ENTITY_KEY_COLUMNS = ["kind", "identity"]
_ATTEMPTS_PER_LENGTH = 3
_MAX_ATTEMPTS = 64


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Detect personal data and return one row per mention.

    The columns are ``doc``, the mention's ``position`` among the text's candidates, its ``kind``,
    the ``mention`` as written, and the normalized ``identity`` shared with other spellings.

    Emails, secrets, private keys, bank accounts, cards, social security and phone numbers, and IP,
    MAC and street addresses are matched by pattern. A name is a known given name followed by a
    capitalized word, or the words following an honorific. Standalone occurrences of a name's parts
    in the same text are also matched.
    """
    candidates = col("candidates")
    gaps = col("gaps")
    given_names = [name for names in GIVEN_NAMES.values() for name in names]

    def word_at(index: Column) -> Column:
        return get(candidates, index)

    def continues_name(index: Column) -> Column:
        after_title = word_at(index - 1).isin(HONORIFICS) & get(gaps, index).rlike(
            _AFTER_HONORIFIC
        )
        second_after_title = word_at(index - 2).isin(HONORIFICS) & get(
            gaps, index - 1
        ).rlike(_AFTER_HONORIFIC)
        after_name = (word_at(index - 1).isin(given_names) | second_after_title) & (
            word_at(index) != word_at(index - 1)
        )
        is_name_like = word_at(index).rlike(f"^{FAMILY_NAME.pattern}$") & ~word_at(
            index
        ).isin(HONORIFICS)
        return (
            after_title | after_name & get(gaps, index).rlike(_WITHIN_NAME)
        ) & is_name_like

    def classify(candidate: Column) -> Column:
        pattern_kinds = [
            when(candidate.rlike(f"^(?:{k.pattern})$"), k.name)
            for k in STRUCTURED_ENTITY_TYPES
        ]
        name_kind = when(candidate.isin(given_names), GIVEN_NAME).otherwise(
            FAMILY_NAME.name
        )
        return when(array_contains("names", candidate), name_kind).when(
            candidate.rlike(r"^.(?!\p{Ll}+$)"), coalesce(*pattern_kinds)
        )

    may_contain_name = exists(
        candidates, lambda candidate: candidate.isin(given_names + HONORIFICS)
    )
    names = F.filter(
        candidates,
        lambda c, i: continues_name(i) | c.isin(given_names) & continues_name(i + 1),
    )
    classified = transform(
        candidates,
        lambda c, i: struct(
            i.alias("position"), classify(c).alias("kind"), c.alias("mention")
        ),
    )
    mention = col("mention")
    return (
        docs.select(
            document_key(docs).alias("doc"), "text", _extract_candidates(docs["text"])
        )
        .select(
            "doc",
            "candidates",
            when(may_contain_name, split("text", _CANDIDATE)).alias("gaps"),
        )
        .withColumn("names", when(gaps.isNotNull(), array_distinct(names)))
        .select(
            "doc",
            inline(
                F.filter(classified, lambda candidate: candidate["kind"].isNotNull())
            ),
        )
        .withColumn(
            "identity",
            _dispatch_by_entity_type(lambda kind: kind.identity(mention), mention),
        )
    )


def assign_surrogates(
    entities: DataFrame, key: str, scratch_dir: str | None = None
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, identity)``.

    Given names are permuted within their script and gender. Other surrogates are generated from an
    HMAC of the identity, retrying on collision with a real entity in the corpus or an already
    assigned surrogate. If two entities collide in the same attempt, the lower identity keeps it.

    A large corpus can exhaust a short format such as ``a@b.org``, so surrogates get longer after
    every few failed attempts. An error is raised only when a fixed-length format is exhausted.

    The mapping is stored in ``scratch_dir`` if given, otherwise in the shared folder.
    """
    entities = checkpoint_step(
        entities.select(*_ENTITY_KEY_COLUMNS).distinct(), within=scratch_dir
    )
    is_given_name = col("kind") == GIVEN_NAME
    identity = col("identity")
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(key)[identity]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", identity.alias("surrogate"))
    surrogate = _dispatch_by_entity_type(_generate_surrogate, lit(None))
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", lit(attempt), *_ENTITY_KEY_COLUMNS))
        attempt_columns = {"seed": seed, "growth": lit(attempt // _ATTEMPTS_PER_LENGTH)}
        proposed = pending.withColumns(attempt_columns).select(
            *_ENTITY_KEY_COLUMNS, surrogate.alias("surrogate")
        )
        proposed = checkpoint_step(proposed, within=scratch_dir)
        available = proposed.join(reserved, ["kind", "surrogate"], "left_anti").groupBy(
            "kind", "surrogate"
        )
        accepted = checkpoint_step(
            available.agg(F.min(identity).alias("identity")), within=scratch_dir
        )
        assigned.append(accepted)
        if accepted.count() == proposed.count():
            return reduce(DataFrame.unionByName, assigned)
        pending = proposed.select(*_ENTITY_KEY_COLUMNS).join(
            accepted, _ENTITY_KEY_COLUMNS, "left_anti"
        )
        reserved = reserved.unionByName(accepted.drop("identity"))
    raise RuntimeError(
        "The corpus uses up nearly all values of a format; no surrogate is left."
    )


def replace_personal_data(
    docs: DataFrame, key: str, count_as: str | None = None
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, preserving all other text and columns.

    ``count_as`` names a column to add or replace with the number of mentions. Null and empty texts,
    and those without personal data, are returned unchanged. Duplicate rows are rewritten
    identically, and IDs may be null. The same ``key`` produces the same surrogates, barring
    collisions. Keep both the key and the query plans secret. The mentions and their surrogate
    mapping are stored in the shared folder only for the duration of this call.
    """
    mention = col("mention")
    surrogate = col("surrogate")
    replacement = _dispatch_by_entity_type(
        lambda kind: kind.render(mention, surrogate), surrogate
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        mentions = checkpoint_step(find_personal_data(docs), within=scratch_dir)
        edits = checkpoint_step(
            mentions.join(
                assign_surrogates(mentions, key, scratch_dir), _ENTITY_KEY_COLUMNS
            )
            .select("doc", struct("position", replacement.alias("text")).alias("edit"))
            .groupBy("doc")
            .agg(collect_set("edit").alias("edits"))
        )
    text = col("row.text")
    has_edits = col("edits").isNotNull()
    unchanged = transform(
        array_except(sequence(lit(0), size("candidates") - 1), "edits.position"),
        lambda i: struct(i.alias("position"), col("candidates")[i].alias("text")),
    )
    parts = zip_with(
        split(text, _CANDIDATE),
        sort_array(concat("edits", unchanged))["text"],
        lambda gap, candidate: concat_ws("", gap, candidate),
    )
    row = col("row").withField(
        "text", when(has_edits, array_join(parts, "")).otherwise(text)
    )
    if count_as:
        row = row.withField(
            count_as, when(has_edits, size("edits")).otherwise(0).cast("long")
        )
    # The edits grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    return (
        docs.select(document_key(docs).alias("doc"), struct("*").alias("row"))
        .join(edits.hint("shuffle_hash"), "doc", "left")
        .withColumn("candidates", when(has_edits, _extract_candidates(text)))
        .select(row.alias("row"))
        .select("row.*")
    )


def _extract_candidates(text: Column) -> Column:
    """Extract all substrings that match an entity pattern, including every capitalized word."""
    return regexp_extract_all(text, lit(_CANDIDATE), 0).alias("candidates")


def _dispatch_by_entity_type(
    value_fn: Callable[[EntityType], Column], default: Column
) -> Column:
    return coalesce(
        *[when(col("kind") == k.name, value_fn(k)) for k in _ENTITY_TYPES], default
    )


def _generate_surrogate(kind: EntityType) -> Column:
    """Generate a surrogate from ``seed`` for ``identity`` padded with ``growth`` filler repeats."""
    padding = repeat(lit(kind.filler), col("growth"))
    return kind.invent(concat(padding, "identity"), col("seed"))


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 hash of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _build_given_name_map(key: str) -> Column:
    """Build a one-to-one map from each given name to the next in its group, ordered by HMAC."""
    pairs = []
    for names in GIVEN_NAMES.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += [
            f"{name}:{surrogate}"
            for name, surrogate in pairwise([*ordered, ordered[0]])
        ]
    return str_to_map(lit(",".join(pairs)))
