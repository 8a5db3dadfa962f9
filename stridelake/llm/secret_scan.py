"""Secret detection using known patterns and a likelihood-ratio test for random strings.

Two first-order character-level Markov models are trained on labelled samples, one on random strings and one on
ordinary identifiers. A sufficiently long string is flagged as a secret if its log-likelihood ratio is
high. Training and scanning use only built-in Spark functions.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    crc32,
    date_from_unix_date,
    explode,
    flatten,
    get,
    initcap,
    inline,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stridelake.functions.values import let
from stridelake.llm.columns import array_literal, text_or_empty
from stridelake.llm.counting import sample_predicate
from stridelake.llm.spans import find_match_spans
from stridelake.sources.files import Folder

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Minimum secret length, for both assigned values and standalone strings.
MIN_SECRET_LENGTH = 12

# Maps each kind of secret to its regex and an optional predicate that matches must satisfy.
SECRET_PATTERNS: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "assign": (
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        >= MIN_SECRET_LENGTH,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", None),
    "hex": ("[0-9a-f]{16,}", None),
}
RANDOM_KIND = "random"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CHARACTER_PATTERN = r"[\w+/-]"
# Minimum weight of the character-class backoff model in each transition probability.
_CLASS_WEIGHT = 0.2
# Additive smoothing, so that no transition has zero probability.
_PSEUDO_COUNT = 0.5
_MODEL_FILE = "log_ratios.json"

# Common words in source code identifiers. They keep the identifier model reliable when the corpus has few words.
_PROGRAM_WORDS = """
    abstract access account adapter address application array attribute authentication background buffer builder
    button cache callback change check class client column command component configuration connection container
    content context controller count create current database default delete description directory display document
    element enabled environment error event exception execute export factory field file filter format function
    generate get group handler header image implementation index initialize input instance interface item key
    layout length library listener load manager maximum message method model module name network number object
    option output package parameter path process project property provider public query queue read remove
    repository request resource response result schema server service session set size source state storage stream
    string system table template thread timeout type update user validate value version view window with write
"""


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each character transition."""

    log_ratios: Sequence[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train on bigram counts from rows of `sample` text and `is_random` labels. Rows with a null are skipped.

        At most two counts per bigram are collected to the driver. With no samples, no string scores as random.
        """
        tokens = explode(
            regexp_extract_all("sample", lit(f"{_CHARACTER_PATTERN}{{2,}}"), 0)
        )
        labelled = samples.dropna(subset="is_random").select(
            col("is_random").cast("boolean"), tokens.alias("run")
        )
        bigrams = labelled.select(
            "is_random", explode(_encode_bigrams(col("run"))).alias("step")
        )
        counts = {False: Counter(), True: Counter()}
        for is_random, bigram, count in (
            bigrams.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][divmod(bigram, len(_ALPHABET))] = count
        pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            [
                round(math.log(p_random / p_identifier), 2)
                for p_random, p_identifier in pairs
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a folder so later batches are scored consistently. Never overwrites a saved model."""
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(list(self.log_ratios)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RandomnessModel":
        return cls(json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def log_ratio(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio, in nats, that a string of letters, digits and `+/_-` is random."""
        lookup = array_literal(list(self.log_ratios), "array<double>")
        return aggregate(
            _encode_bigrams(candidate),
            lit(0.0),
            lambda acc, bigram: acc + get(lookup, bigram),
        )


def generate_training_samples(
    docs: DataFrame, sample_documents: int = 500, max_phrases: int = 5_000
) -> DataFrame:
    """Generate synthetic training rows from a bounded sample of an unlabelled corpus.

    At most `max_phrases` three-word phrases are sampled from about `sample_documents` documents. Each is formatted
    in common identifier styles, and its digest in common key encodings.
    """
    sampled = docs.where(sample_predicate(sample_documents, docs.count(), "doc_id"))
    trigrams = regexp_extract_all(
        lower(text_or_empty()), lit(r"(?<!\S)[a-z]{1,15}(?: [a-z]{1,15}){2}(?!\S)"), 0
    )
    corpus_phrases = (
        sampled.select(explode(trigrams).alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"))
        .limit(max_phrases)
    )
    words = _PROGRAM_WORDS.split()
    seeds = [
        " ".join((words * 2)[start::stride][:3])
        for start in range(len(words))
        for stride in range(7, 47, 5)
    ]
    phrases = corpus_phrases.union(
        docs.sparkSession.range(0, 1, 1, 1).select(
            explode(array_literal(seeds, "array<string>"))
        )
    )

    phrase = col("phrase")
    digest = sha2(phrase, 256)
    base64 = substring(F.base64(unhex(digest)), 1, 32)
    identifiers = [
        translate(phrase, " ", ""),
        translate(initcap(phrase), " ", ""),
        translate(upper(phrase), " ", "_"),
        translate(phrase, " ", "/"),
        concat(translate(phrase, " ", "_"), (crc32(phrase) % 100).cast("string")),
        concat_ws(
            "-",
            translate(phrase, " ", "-"),
            date_from_unix_date((crc32(phrase) % 25_000).cast("int")),
        ),
    ]
    secrets = [
        base64,
        translate(upper(base64), "+/", ""),
        translate(lower(base64), "+/", ""),
        md5(phrase),
    ]
    secrets += [
        translate(substring(F.base64(unhex(sha2(phrase, 512))), 1, 72), "+/", "-_")
    ]
    rows = [
        struct(sample.alias("sample"), lit(False).alias("is_random"))
        for sample in identifiers
    ]
    rows += [
        struct(sample.alias("sample"), lit(True).alias("is_random"))
        for sample in secrets
    ]
    return phrases.select(inline(array(*rows)))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = MIN_SECRET_LENGTH,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add `secrets`: spans of `start`, `end` and `kind`, sorted by start and then by `SECRET_PATTERNS` order.

    A pattern's span covers its full match, and spans from different patterns may overlap. A token of `min_length`
    or more letters, digits and `+/_-` is reported as `random` if it reaches `min_log_ratio` and no pattern's span
    contains it. Null or empty text has no spans. Rows are scanned independently and in full, with no shuffle.
    """
    kinds = [*SECRET_PATTERNS, RANDOM_KIND]

    def find_spans(
        kind: str, pattern: str, predicate: Callable[[Column], Column] | None
    ) -> Column:
        rank = lit(kinds.index(kind)).alias("rank")
        matches = find_match_spans(text_or_empty(), pattern, predicate)
        return transform(
            matches,
            lambda span: struct(
                span["start"].alias("start"), rank, span["end"].alias("end")
            ),
        )

    def label_span(span: Column) -> Column:
        kind = get(lit(kinds), span["rank"])
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
        )

    pattern_spans = [find_spans(kind, *rule) for kind, rule in SECRET_PATTERNS.items()]
    random_spans = find_spans(
        RANDOM_KIND,
        f"{_CHARACTER_PATTERN}{{{min_length},}}",
        lambda token: model.log_ratio(token) >= min_log_ratio,
    )
    all_spans = let(
        array(*pattern_spans),
        lambda groups: concat(
            flatten(groups), aggregate(groups, random_spans, _exclude_contained_spans)
        ),
    )
    return docs.withColumn("secrets", transform(sort_array(all_spans), label_span))


def _exclude_contained_spans(candidates: Column, form: Column) -> Column:
    """Drop candidates contained in a span of `form`, which holds one pattern's sorted, non-overlapping matches."""

    def find_preceding_span(position: Column) -> Column:
        def bisect_step(index: Column, step: Column) -> Column:
            return when(
                get(form, index + step)["start"] <= position, index + step
            ).otherwise(index)

        return get(
            form,
            aggregate(
                lit([1 << bit for bit in reversed(range(28))]), lit(-1), bisect_step
            ),
        )

    return F.filter(
        candidates,
        lambda span: zeroifnull(find_preceding_span(span["start"])["end"])
        < span["end"],
    )


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer."""

    def encode_pairs(codes: Column) -> Column:
        left, right = (F.slice(codes, start, size(codes) - 1) for start in (1, 2))
        return zip_with(
            left, right, lambda first, second: first * len(_ALPHABET) + second
        )

    ascii_to_index = array_literal(
        [_ALPHABET.find(chr(code)) for code in range(128)], "array<int>"
    )
    return let(
        transform(split(token, ""), lambda char: get(ascii_to_index, F.ascii(char))),
        encode_pairs,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate character transition probabilities, backing off to character-class transitions."""
    char_classes = [members for members in _CHARACTER_CLASSES for _ in members]
    symbols = range(len(_ALPHABET))
    class_counts = Counter()
    for (first, second), count in counts.items():
        class_counts[char_classes[first], char_classes[second]] += count

    probabilities = []
    for first in symbols:
        backoff = [
            class_counts[char_classes[first], members] / len(members) + _PSEUDO_COUNT
            for members in char_classes
        ]
        backoff_total, observed_total = sum(backoff), sum(
            counts[first, second] for second in symbols
        )
        weight = (
            (1 - _CLASS_WEIGHT) * observed_total / (observed_total + len(_ALPHABET))
        )
        probabilities += [
            weight * counts[first, second] / max(observed_total, 1)
            + (1 - weight) * backoff[second] / backoff_total
            for second in symbols
        ]
    return probabilities
