"""Redaction of personal data and the terms that could reveal it (based on Sánchez and Batet, JASIST 2016).

Protected entities are the direct identifiers in the texts, plus any names supplied by the caller. Masking one is
not enough if another term occurs almost exclusively with it. A term's *disclosure* of an entity is their pointwise
mutual information divided by the entity's information content, using corpus-wide document frequencies: 0 for
an unrelated term, and 1 for one that implies the entity. A term above the disclosure threshold is generalised
if that is safe, and removed otherwise. A term is a lowercased word with surrounding punctuation stripped.
"""

import re
import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from stridelake.limits import MAX_BROADCAST_ROWS
from stridelake.llm.arrays import lengths_to_offsets
from stridelake.llm.blocks import add_columns, map_blocks
from stridelake.llm.columns import unique_column_name, text_or_empty
from stridelake.llm.identifiers import Mention, normalise_entity, find_identifiers
from stridelake.llm.words import WHITE_SPACE, Words, hash_words, count_ids_per_text
from stridelake.operators.skew import lookup_join, salted_join
from stridelake.scratch import materialize

NAME_KIND = "name"
TERM_KIND = "term"

_PUNCTUATION = string.punctuation + "¡«»¿–—‘’“”„…"
_COUNT_BLOCK_BYTES = 6 << 20

_TEXT_ENTITIES_SCHEMA = {
    "text_key": "bigint",
    "text": "string",
    "entities": "array<bigint>",
}
_TERM_OCCURRENCE_SCHEMA = {
    "text_key": "bigint",
    "ceiling": "bigint",
    "term": "bigint",
    "broader": "bigint",
}
_FINDINGS_SCHEMA = {
    "personal_data": "array<struct<start: int, end: int, kind: string>>",
    "sanitised": "string",
}


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that define which entities are protected and when a term reveals one.

    A term co-occurs with an entity if a text contains both, at any distance. It reveals the entity if its disclosure
    exceeds `max_disclosure` and they co-occur in at least `min_texts` distinct texts, so duplicates are not evidence.
    `broader_terms` generalises terms, such as a town to its region; other terms are truncated to `stem` characters.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    names: Collection[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    stem: int = 3

    def mentions(self, texts: list[str]) -> list[list[Mention]]:
        """Return the protected entity mentions in each text, sorted by start offset."""
        mentions_per_text = list(map(find_identifiers, texts))
        if names := list(filter(None, self.names)):
            pattern = regex.compile(r"(?i)(?<!\w)\L<names>(?!\w)", names=names)
            for text, mentions in zip(texts, mentions_per_text):
                mentions += [
                    Mention(*match.span(), NAME_KIND)
                    for match in pattern.finditer(text)
                ]
                mentions.sort(key=lambda mention: mention.start)
        return mentions_per_text

    def terms(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the normalised term and its generalisation for each word."""
        terms = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, self.stem), "*", ""
        )
        indices = pc.index_in(
            terms, value_set=pa.array(list(self.broader_terms), pa.string())
        )
        mapped_terms = pa.array(
            [f"[{broader}]" for broader in self.broader_terms.values()], pa.string()
        ).take(indices)
        return terms, pc.coalesce(mapped_terms, stems)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add the `personal_data` spans, sorted by start offset, and the `sanitised` text.

    Entities are masked with their kind, such as `[EMAIL]`; overlapping entities share one mask. A term that reveals an
    entity in its text is replaced throughout that text. Texts with no protected entity are unchanged, and null text
    stays null and has no spans. Every row counts as a document, and identical texts get identical results.
    """
    edits = materialize(_plan_term_edits(docs, policy), "edits")
    key = unique_column_name(docs, "_text_key")
    terms = unique_column_name(docs, "_terms")
    per_text = edits.groupBy(col("text_key").alias(key)).agg(
        collect_list(struct("term", "remove")).alias(terms)
    )
    keyed = docs.withColumn(key, _text_key())
    if edits.count() <= MAX_BROADCAST_ROWS.of(docs.sparkSession):
        joined = keyed.join(broadcast(per_text), key, "left")
    else:
        joined = salted_join(keyed, per_text, [key], "doc_id", "left")
    findings = add_columns(
        joined,
        partial(_sanitise_block, policy),
        [text_or_empty(), col(terms)],
        _FINDINGS_SCHEMA,
    )
    return findings.withColumn(
        "sanitised", coalesce("sanitised", col("text").cast("string"))
    ).drop(key, terms)


def with_sanitised_text(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the same rows and columns with `text` sanitised."""
    row_col = unique_column_name(docs, "_row")
    sanitised = sanitise(docs.withColumn(row_col, struct("*")), policy)
    return sanitised.select(
        col(row_col).withField("text", col("sanitised")).alias("row")
    ).select("row.*")


def _text_key() -> Column:
    return xxhash64(text_or_empty())


def _plan_term_edits(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the revealing terms in each text, with `remove` set if the generalisation is also revealing."""
    num_docs = docs.count()
    extracted = map_blocks(
        docs,
        partial(_extract_text_entities, policy),
        [text_or_empty(), _text_key()],
        _TEXT_ENTITIES_SCHEMA,
    )
    entity_texts = materialize(
        extracted.groupBy(*_TEXT_ENTITIES_SCHEMA).agg(count("*").alias("copies")),
        "holders",
    )
    entities = materialize(
        _recurring_entities(entity_texts, policy, num_docs), "entities"
    )
    pairs = _candidate_terms(docs, entity_texts, entities, policy).join(
        entities, "text_key"
    )
    pairs = materialize(
        pairs.where(col("of_term") <= col("ceiling")).drop("ceiling"), "co-occurrences"
    )

    grouped_pairs = pairs.groupBy("entity", "term", "of_entity", "of_term")
    pair_counts = grouped_pairs.agg(
        F.sum("copies").alias("together"), count("*").alias("texts")
    )
    info_content = log(lit(num_docs) / col("of_entity"))
    disclosure = try_divide(
        log(col("together") / col("of_term")) + info_content, info_content
    )
    revealing = pair_counts.where(
        (col("texts") >= policy.min_texts) & (disclosure > policy.max_disclosure)
    )
    revealing = materialize(revealing.select("entity", "term"), "revealing-terms")

    occurrences = pairs.where(col("broader").isNotNull()).select(
        "text_key", "entity", "term", "broader"
    )
    revealing_occurrences = lookup_join(
        occurrences, revealing, ["entity", "term"], "text_key", "left_semi"
    )
    revealing_broader = revealing.select(
        "entity", col("term").alias("broader"), lit(True).alias("remove")
    )
    flagged = lookup_join(
        revealing_occurrences,
        revealing_broader,
        ["entity", "broader"],
        "text_key",
        "left",
    )
    return flagged.groupBy("text_key", "term").agg(
        (count("remove") > 0).alias("remove")
    )


def _recurring_entities(
    entity_texts: DataFrame, policy: SanitisationPolicy, num_docs: int
) -> DataFrame:
    """Return each text's entities that a term could reveal, with such a term's max document frequency (`ceiling`).

    A more frequent term stays within `max_disclosure` even if it occurs in every document containing the entity.
    Entities that occur in exactly the same texts are revealed by the same terms, so they are merged: a list of
    addresses that is quoted twice costs no more than a single address.
    """
    text_entities = entity_texts.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    entity_counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("of_entity"),
        count("*").alias("texts"),
        bit_xor("text_key").alias("texts_key"),
    )
    doc_freq = col("of_entity")
    recurring = entity_counts.where(
        (col("texts") >= policy.min_texts) & (doc_freq < num_docs)
    )
    max_term_docs = ceil(
        doc_freq * F.pow(lit(num_docs) / doc_freq, 1.0 - policy.max_disclosure)
    ).alias("ceiling")
    joined = salted_join(text_entities, recurring, ["entity"], "text_key")
    return joined.select(
        "text_key", "copies", col("texts_key").alias("entity"), doc_freq, max_term_docs
    ).distinct()


def _candidate_terms(
    docs: DataFrame,
    entity_texts: DataFrame,
    entities: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return terms and generalisations whose document frequency (`of_term`) lets them reveal an entity in the text."""
    texts = entity_texts.join(
        entities.groupBy("text_key").agg(F.max("ceiling").alias("ceiling")), "text_key"
    )
    inputs = [col("text"), col("text_key"), col("ceiling")]
    occurrences = materialize(
        map_blocks(
            texts, partial(_distinct_terms, policy), inputs, _TERM_OCCURRENCE_SCHEMA
        ),
        "term-uses",
    )

    schema = {"term": "bigint", "documents": "bigint"}
    partial_counts = map_blocks(
        docs,
        partial(_count_terms, policy),
        [text_or_empty()],
        schema,
        _COUNT_BLOCK_BYTES,
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("documents").alias("of_term"))
    doc_freqs = materialize(
        doc_freqs.where(col("of_term") >= policy.min_texts), "term-counts"
    )
    joined = lookup_join(occurrences, doc_freqs, ["term"], "text_key")
    return joined.where(col("of_term") <= col("ceiling")).drop("ceiling")


def _count_terms(policy: SanitisationPolicy, texts: pa.Array) -> dict:
    """Compute the document frequency of each term and generalisation in `texts`."""
    words = Words.of(texts)
    keys, counts = [], []
    for forms in map(pc.dictionary_encode, policy.terms(words.vocabulary)):
        _, term_ids, _ = count_ids_per_text(
            words.owners, forms.indices.to_numpy()[words.ids]
        )
        keys.append(hash_words(forms.dictionary).view(np.int64))
        counts.append(np.bincount(term_ids, minlength=len(forms.dictionary)))
    return {"term": np.concatenate(keys), "documents": np.concatenate(counts)}


def _extract_non_entity_words(
    text: str, mentions: list[Mention]
) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty, punctuation-stripped words that overlap no mention, and their start offsets."""
    word_char = f"[^{re.escape(WHITE_SPACE + _PUNCTUATION)}]"
    parts = re.split(f"({word_char}(?:[^{WHITE_SPACE}]*{word_char})?)", text)
    offsets = lengths_to_offsets(list(map(len, parts)))
    starts, ends = offsets[1:-1:2], offsets[2::2]
    is_non_entity = np.ones(len(starts), bool)
    for mention in mentions:
        is_non_entity[
            ends.searchsorted(mention.start, "right") : starts.searchsorted(mention.end)
        ] = False
    return (
        pa.array(parts[1::2], pa.string()).filter(is_non_entity),
        starts[is_non_entity],
    )


def _extract_text_entities(
    policy: SanitisationPolicy, block: pa.Array, keys: pa.Array
) -> dict:
    """Return the texts that contain an entity, each with its distinct entity hashes."""
    texts = block.to_pylist()
    entities = [
        sorted(
            {
                xxh3_64_intdigest(normalise_entity(text, mention).encode()) >> 1
                for mention in mentions
            }
        )
        for text, mentions in zip(texts, policy.mentions(texts))
    ]
    mask = pa.array(map(bool, entities), pa.bool_())
    return {
        "text_key": keys.filter(mask),
        "text": block.filter(mask),
        "entities": list(filter(None, entities)),
    }


def _distinct_terms(
    policy: SanitisationPolicy, texts: pa.Array, keys: pa.Array, ceilings: pa.Array
) -> dict:
    """Return a row for each distinct term and generalisation in each text. Generalisations have a null `broader`."""
    words = Words.of(texts)
    forms = pa.concat_arrays(
        [form.cast(pa.string()) for form in policy.terms(words.vocabulary)]
    ).dictionary_encode()
    terms, broader = np.split(forms.indices.to_numpy(), 2)
    text_indices, form_ids, _ = count_ids_per_text(
        np.tile(words.owners, 2), np.concatenate([terms[words.ids], broader[words.ids]])
    )
    hashes = hash_words(forms.dictionary).view(np.int64)
    term_to_broader = np.full(len(hashes), -1)
    term_to_broader[terms] = broader
    return {
        "text_key": keys.take(text_indices),
        "ceiling": ceilings.take(text_indices),
        "term": hashes[form_ids],
        "broader": pa.array(
            hashes[term_to_broader[form_ids]], mask=term_to_broader[form_ids] < 0
        ),
    }


def _sanitise_block(
    policy: SanitisationPolicy, block: pa.Array, edits: pa.Array
) -> dict:
    """Return each text's redacted spans and sanitised text. The sanitised text is None if nothing changed."""
    texts = block.to_pylist()
    spans = []
    sanitised = []
    for text, mentions, text_edits in zip(
        texts, policy.mentions(texts), edits.to_pylist()
    ):
        changes = [(mention, f"[{mention.kind.upper()}]") for mention in mentions]
        if text_edits:
            changes += _build_term_replacements(
                policy,
                text,
                mentions,
                {edit["term"]: edit["remove"] for edit in text_edits},
            )
            changes.sort(key=lambda change: change[0].start)
        spans.append([mention._asdict() for mention, _ in changes])
        sanitised.append(_apply_replacements(text, changes) if changes else None)
    return {"personal_data": spans, "sanitised": sanitised}


def _build_term_replacements(
    policy: SanitisationPolicy,
    text: str,
    mentions: list[Mention],
    should_remove: Mapping[int, bool],
) -> list[tuple[Mention, str]]:
    words, starts = _extract_non_entity_words(text, mentions)
    keys = hash_words(policy.terms(words)[0]).view(np.int64)
    indices = np.flatnonzero(np.isin(keys, list(should_remove)))
    _, broader = policy.terms(words.take(indices))
    matches = zip(
        keys[indices].tolist(),
        starts[indices].tolist(),
        words.take(indices).to_pylist(),
        broader.to_pylist(),
    )
    return [
        (
            Mention(start, start + len(word), TERM_KIND),
            "[REMOVED]" if should_remove[key] else generalisation,
        )
        for key, start, word, generalisation in matches
    ]


def _apply_replacements(text: str, changes: list[tuple[Mention, str]]) -> str:
    parts, cursor = [], 0
    for mention, replacement in changes:
        if mention.start >= cursor:
            parts += [text[cursor : mention.start], replacement]
        cursor = max(cursor, mention.end)
    return "".join([*parts, text[cursor:]])
