"""Sentence-based licence detection (German, Manabe and Inoue, 2010) in pure Spark SQL."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelflake.llm.licence_rules import (
    CATEGORIES,
    LICENCE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

_SENTENCE_END = r"(?<!\bv|\bver|\binc|\bltd)[.?]+(?=\s|$)|\n\s*\n"
_UNKNOWN = "_"
_MAX_UNKNOWN_BETWEEN = 2


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``licences``, strictest ``category`` and matched ``sentences``.

    Each sentence of the full ``text`` is normalised and mapped to the ids of the known licence
    sentences it contains. Rules are applied to that sequence in order, allowing up to two unknown
    sentences between known ones. Licences are deduplicated and listed in order of first occurrence.

    A text that is null, empty or matches no rule has no licences and the category ``none``. Rows
    are processed independently, including duplicates. Ids may be null; extra columns are ignored.
    """
    text = col("text")
    sentences = F.filter(
        transform(split(text, _SENTENCE_END), _normalise), lambda s: s != ""
    )
    sequence = array_join(transform(sentences, _match_sentence_ids), " ")
    tagged_sequence = aggregate(
        lit([[_rule_to_regex(rule), f"<{rule.licence}> "] for rule in RULES]),
        concat("sequence", lit(" ")),
        lambda acc, rule: regexp_replace(acc, rule[0], rule[1]),
    )
    licences = array_distinct(regexp_extract_all(tagged_sequence, lit("<(.+?)>")))
    ranks = {rule.licence: CATEGORIES.index(rule.category) for rule in RULES}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    strictest_rank = array_max(transform("licences", lambda licence: rank_map[licence]))
    return (
        docs.select("doc_id", lower("text").alias("text"))
        .select(
            "doc_id",
            when(_has_licence_keyword(text), sequence).otherwise("").alias("sequence"),
        )
        .withColumn("sentences", regexp_extract_all("sequence", lit(r"[a-z]\S*"), 0))
        .withColumn(
            "licences", when(size("sentences") > 0, licences).otherwise(array())
        )
        .select(
            "doc_id",
            "licences",
            coalesce(get(lit(CATEGORIES), strictest_rank), lit("none")).alias(
                "category"
            ),
            "sentences",
        )
    )


def _has_licence_keyword(text: Column) -> Column:
    return exists(lit(LICENCE_KEYWORDS), lambda keyword: text.contains(keyword))


def _normalise(sentence: Column) -> Column:
    words = regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    words = trim(regexp_replace(words, r"[^\p{L}\p{N}.]+", " "))
    # Drop standalone clause numbers so they do not count as sentences.
    return replace(regexp_replace(words, r"^\d+$", ""), lit("licence"), lit("license"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return matching sentence ids in order. Several can match, as notices often omit full stops."""
    matches = [
        struct(
            regexp_instr(sentence, lit(rf"\b{pattern}(?!\S)")).alias("place"),
            lit(name).alias("name"),
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*matches), lambda match: match["place"] > 0)
    )["name"]
    joined_ids = when(
        _has_licence_keyword(sentence), array_join(matched_ids, " ")
    ).otherwise("")
    return regexp_replace(joined_ids, "^$", _UNKNOWN)


def _rule_to_regex(rule: LicenceRule) -> str:
    """Convert a rule to a regular expression over space-terminated sentence ids."""
    patterns = []
    for term in rule.sentences.split():
        alternatives = "|".join(map(re.escape, term.removesuffix("?").split("|")))
        gap = f"(?:{_UNKNOWN} ){{0,{_MAX_UNKNOWN_BETWEEN}}}"
        patterns.append(f"(?:(?:{alternatives}) {gap})" + "?" * term.endswith("?"))
    return r"(?<!\S)" + "".join(patterns)
