"""License notice detection using an exact set-similarity join of text blocks with templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. The join follows PPJoin (Xiao et al., 2008). With words ordered from rarest to most frequent
in the corpus, a matching block must contain a word from the template's prefix, so only prefixes are
indexed. Everything uses built-in Spark functions; texts are read once and not shuffled.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.inputs import texts_by_id
from tillbook.llm.license_templates import PHRASES, TEMPLATES, Template
from tillbook.workspace import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PHRASE_MATCHES_SCHEMA = "array<struct<word:bigint,label:string>>"
_PREFIX_INDEX_SCHEMA = (
    "array<struct<rank:bigint,template_at:int,template:int,label:string,family:string,"
    "template_ranks:array<bigint>,required:int>>"
)


def _tokenize_blocks(separator: str) -> Column:
    """Split `text` into blocks and tokenize each, lowercasing ASCII letters only."""
    is_ascii = F.length("text") == F.octet_length("text")
    ascii_lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    blocks = F.split(
        F.when(is_ascii, F.lower("text")).otherwise(ascii_lowered), separator
    )
    return F.transform(
        blocks, lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0)
    )


def _tokenize_literal(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"{text!r} has no words to look for")
    return words


def _build_vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted(
        {word for template in templates for word in _tokenize_literal(template.text)}
    )


def _find_phrase_matches(words: Column, phrase: list[str], label: str) -> Column:
    """Return the zero-based `word` offset and the `label` of each occurrence of a phrase."""

    def match_at(_: Column, position: Column) -> Column:
        matches = (
            F.get(words, position + offset) == word
            for offset, word in enumerate(phrase)
        )
        hit = F.struct(position.alias("word"), F.lit(label).alias("label"))
        return F.when(reduce(and_, matches), hit)

    has_all_words = reduce(and_, (F.array_contains(words, word) for word in phrase))
    hits = F.array_compact(F.transform(words, match_at))
    return F.when(has_all_words, hits).otherwise(F.array().cast(_PHRASE_MATCHES_SCHEMA))


def _extract_text_features(
    docs: DataFrame,
    templates: Sequence[Template],
    phrases: Mapping[str, str],
    separator: str,
) -> DataFrame:
    """Extract and materialize `n_words`, `phrases` and `blocks` in one pass over the texts.

    Each block is reduced to its distinct template words, as no others contribute to an overlap.
    """
    words = F.col("words")
    vocabulary = _build_vocabulary(templates)
    matches = (
        _find_phrase_matches(words, _tokenize_literal(phrase), label)
        for phrase, label in phrases.items()
    )

    def extract_template_words(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    tokenized = texts_by_id(docs).select(
        "doc_id", _tokenize_blocks(separator).alias("blocks")
    )
    features = tokenized.withColumn("words", F.flatten("blocks")).select(
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.sort_array(F.concat(F.array().cast(_PHRASE_MATCHES_SCHEMA), *matches)).alias(
            "phrases"
        ),
        F.transform("blocks", extract_template_words).alias("blocks"),
    )
    return materialize(features, "digest")


def _sort_by_frequency_desc(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    token_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(token_counts.collect())
    return sorted(vocabulary, key=lambda token: -frequency.get(token, 0))


def _build_prefix_index(
    templates: Sequence[Template], token_order: list[str], threshold: Fraction
) -> list[dict]:
    """Index each template's prefix: the words that can be the rarest a matching block shares."""
    rank_by_token = {
        token: -position for position, token in enumerate(token_order, start=1)
    }
    entries = []
    for template_id, (label, family, text) in enumerate(templates):
        ranks = sorted({rank_by_token[token] for token in _tokenize_literal(text)})
        min_overlap = math.ceil(threshold * len(ranks))
        template_fields = {"template": template_id, "label": label, "family": family}
        template_fields |= {"template_ranks": ranks, "required": min_overlap}
        for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            entries.append({"rank": rank, "template_at": position, **template_fields})
    return entries


def _join_templates(
    features: DataFrame, templates: Sequence[Template], threshold: float
) -> DataFrame:
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "Give at least one template, and a threshold above 0 and at most 1"
        )
    blocks = features.select("doc_id", F.posexplode("blocks").alias("block", "tokens"))
    token_order = _sort_by_frequency_desc(blocks, _build_vocabulary(templates))
    entries = _build_prefix_index(
        templates, token_order, Fraction(threshold).limit_denominator()
    )
    # Safe to broadcast: the index size is bounded by the template word count, not the corpus size.
    index_rows = F.inline(F.from_json(F.lit(json.dumps(entries)), _PREFIX_INDEX_SCHEMA))
    prefix_index = F.broadcast(
        features.sparkSession.range(1, numPartitions=1).select(index_rows)
    )

    ranks = F.sort_array(
        F.transform("tokens", lambda word: -F.array_position(F.lit(token_order), word))
    )
    probes = (
        blocks.filter(F.size("tokens") >= min(entry["required"] for entry in entries))
        .select("doc_id", "block", ranks.alias("ranks"))
        .select("*", F.posexplode("ranks").alias("at", "rank"))
    )
    size = F.size("ranks")
    template_size = F.size("template_ranks")
    min_overlap = F.col("required")
    length_filter = size >= min_overlap
    positional_filter = (
        F.least(size - F.col("at"), template_size - F.col("template_at")) >= min_overlap
    )
    # The join emits a pair once per shared prefix word; deduplicate by keeping only the rarest.
    is_first_match = F.get("shared", 0) == F.col("rank")
    return (
        probes.join(prefix_index, "rank")
        .filter(length_filter & positional_filter)
        .withColumn("shared", F.array_intersect("ranks", "template_ranks"))
        .filter(is_first_match & (F.size("shared") >= min_overlap))
        .select(
            "doc_id",
            "block",
            "template",
            "label",
            "family",
            F.size("shared").alias("shared_words"),
            (F.size("shared") / template_size).alias("containment"),
        )
    )


def find_template_matches(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    block_separator: str = r"\n",
) -> DataFrame:
    """Find the (text block, template) pairs with a containment of at least `threshold`.

    Containment is the fraction of the template's distinct words that occur in the block. Blocks are
    lines by default. `block_separator` is a regular expression matching whitespace or punctuation;
    splitting on blank lines works well for source code.

    Returns `doc_id`, `block` and `template` (both zero-based), `label`, `family`, `shared_words`
    and `containment`. See `scan_licenses` for the handling of nulls and duplicate ids.
    """
    return _join_templates(
        _extract_text_features(docs, templates, {}, block_separator),
        templates,
        threshold,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_separator: str = r"\n",
) -> DataFrame:
    """Detect license phrases and notices in each document.

    Returns `doc_id`, `n_words`, `phrases`, `notices`, `labels` and `score`. `phrases` lists the
    zero-based `word` offset and `label` of every phrase occurrence. `notices` lists the `block`,
    `label` and `containment` of matching templates. Only the top matches per block and family are
    kept, ranked by containment and then shared words, including ties. `labels` holds the sorted
    labels of both. `score` is the highest containment, where a phrase counts as 1, or 0 if nothing
    matches.

    A null text is treated as empty. Other columns are ignored; null and duplicate ids are handled
    as described in `inputs`.
    """
    features = _extract_text_features(docs, templates, phrases, block_separator)
    family_window = Window.partitionBy("doc_id", "block", "family")
    match_rank = F.rank().over(
        family_window.orderBy(F.desc("containment"), F.desc("shared_words"))
    )
    notice = F.struct("block", "label", "containment")
    notices = (
        _join_templates(features, templates, threshold)
        .repartition("doc_id")
        .withColumn("standing", match_rank)
        .filter(F.col("standing") == 1)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    )
    empty_notices = F.array().cast(notices.schema["notices"].dataType)
    labels = F.sort_array(F.array_union("phrases.label", "notices.label"))
    score = F.greatest(
        F.array_max("notices.containment"), (F.size("phrases") > 0).cast("double")
    )
    return (
        features.drop("blocks")
        .join(notices, "doc_id", "left")
        .withColumn("notices", F.coalesce("notices", empty_notices))
        .withColumns({"labels": labels, "score": score})
    )
