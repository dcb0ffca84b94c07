"""Detect and mask credentials with character-level Markov models, using only built-in functions.

One model captures character transitions in random strings, the other in ordinary identifiers.
A long token is reported if it is much more likely under the first model. Secrets that match a
known pattern are reported regardless of their score, which is still included in the output.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named
from tallymill.llm.batches import sanitize_text
from tallymill.llm.matches import mask_spans, let, find_match_spans

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
# Maps each kind of secret to (regex, capture group holding the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (_ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
MIN_SCORE = 10.0
PLACEHOLDER = "[SECRET]"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# The Markov states are the printable ASCII characters plus one catch-all state.
_FIRST_CODE, _OTHER_CODE = 32, 127
_STATES = "".join(map(chr, range(_FIRST_CODE, _OTHER_CODE + 1)))
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "".join(state for state in _STATES if not state.isalnum()),
)
# Words commonly used in source code identifiers.
_CODE_WORDS = (
    "abstract account adapter application array async buffer build cache callback client config "
    "connection context controller count create data default delete error event exception factory "
    "file format function get handler header http image index input item java json key lib list "
    "local manager map max message method model module name number object output path property "
    "provider proxy query queue read request resource response server service set size source src "
    "string system table test timeout type update user util value version view window worker write"
).split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-probability ratio of each state transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio in nats; positive means more likely random."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(value), F.lit(0.0), lambda acc, i: acc + lookup[i]
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to ``samples (value, is_random)``, skipping rows where either is null.

    At most 2 x 96 x 96 transition counts are collected to the driver. A model with no samples
    treats all character classes as equally likely.
    """
    transitions = samples.select(
        "is_random",
        F.explode(_transition_indices(sanitize_text("value"))).alias("step"),
    )
    counts = {True: Counter(), False: Counter()}
    counts_df = (
        transitions.filter("is_random IS NOT NULL").groupBy("is_random", "step").count()
    )
    for is_random, transition, count in counts_df.collect():
        counts[is_random][
            tuple(_STATES[i] for i in divmod(transition, len(_STATES)))
        ] = count
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 4)
            for p_random, p_ordinary in probabilities
        )
    )


def generate_training_samples(
    docs: DataFrame, text: str = "text", sample_rows: int = 4000
) -> DataFrame:
    """Generate labelled training samples in the languages of an unlabelled corpus.

    Ordinary identifiers are built from one phrase from each of up to ``sample_rows`` documents,
    plus ``sample_rows`` phrases of programming terms. Random samples are hashes in common encodings.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - 200, F.lit(1))) + 1
    phrase = F.regexp_extract(
        F.substring("text", start, 200), " ((?:[a-z]+ ){2}[a-z]+) ", 1
    )
    sampled_phrases = (
        texts.select(F.explode(F.array(phrase)).alias("phrase"))
        .filter("phrase != ''")
        .groupBy(F.pmod(F.xxhash64("phrase"), sample_rows).alias("id"))
        .agg(F.split(F.min_by("phrase", F.xxhash64("phrase")), " ").alias("words"))
    )
    seeds = docs.sparkSession.range(sample_rows, numPartitions=1)
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = (
        vocabulary[F.pmod(F.hash("id", F.lit(n)), len(_CODE_WORDS))] for n in range(3)
    )
    phrases = sampled_phrases.union(seeds.select("id", F.array(*sampled_words)))
    identifier_samples = phrases.select(
        F.explode(_generate_identifiers(F.col("words"), F.col("id"))), F.lit(False)
    )
    random_samples = seeds.select(
        F.explode(_generate_random_strings(F.col("id"))), F.lit(True)
    )
    return identifier_samples.union(random_samples).toDF("value", "is_random")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` of ``(kind, start, end, secret_start, score)``, sorted by start, then pattern.

    An assignment's span includes the variable name; the score covers only the secret, from
    ``secret_start`` to ``end``. A token of 20 or more characters that scores at least ``min_score``
    gets kind ``random``, which sorts last, unless a known pattern matched the same secret.

    Null or empty text yields no spans. Each row is scanned in full and independently, including
    duplicates. An existing ``spans`` column is replaced.
    """
    return docs.withColumn(
        "spans", _find_secret_spans(sanitize_text(text), model, min_score)
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each secret from :func:`find_secrets` with ``[SECRET]``, keeping all rows and columns.

    Assignments keep their variable name, and overlapping secrets share one placeholder. Text
    without secrets, including null, is unchanged.
    """
    secret_spans = F.transform(
        _find_secret_spans(sanitize_text(text), model, min_score),
        lambda span: F.struct(
            span["secret_start"].alias("start"), span["end"].alias("end")
        ),
    )
    masked = mask_spans(sanitize_text(text), secret_spans, PLACEHOLDER)
    return docs.withColumn(text, F.coalesce(masked, named(text)))


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_score: float
) -> Column:
    def score_matches(matches: Column, kind: str) -> Column:
        rank = [*SECRET_PATTERNS, RANDOM_KIND].index(kind)
        return F.transform(
            matches,
            lambda span: F.struct(
                span["start"].alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                span["end"].alias("end"),
                (span["end"] - F.length(span["value"])).alias("secret_start"),
                model.score(span["value"]).alias("score"),
            ),
        )

    def find_pattern_spans(content: Column, kind: str) -> Column:
        pattern, group, min_length = SECRET_PATTERNS[kind]
        matches = find_match_spans(content, pattern, group)
        return score_matches(
            F.filter(matches, lambda span: F.length(span["value"]) >= min_length), kind
        )

    def find_candidates(content: Column) -> Column:
        tokens = score_matches(find_match_spans(content, _TOKEN_PATTERN), RANDOM_KIND)
        random_spans = F.filter(tokens, lambda span: span["score"] >= min_score)
        return F.sort_array(
            F.concat(
                *(find_pattern_spans(content, kind) for kind in SECRET_PATTERNS),
                random_spans
            )
        )

    return let(let(text, find_candidates), _deduplicate_spans)


def _deduplicate_spans(spans: Column) -> Column:
    """Drop ``random`` spans that duplicate the secret of one of the preceding few sorted spans."""

    def should_keep(span: Column, index: Column) -> Column:
        preceding = F.array(
            *(
                F.get(spans, index - offset - 1)
                for offset in range(len(SECRET_PATTERNS))
            )
        )
        is_duplicate = F.exists(
            preceding,
            lambda x: (x["secret_start"] == span["start"]) & (x["end"] == span["end"]),
        )
        return (span["kind"] != RANDOM_KIND) | ~is_duplicate.eqNullSafe(True)

    def select_output_fields(span: Column) -> Column:
        field_names = "kind", "start", "end", "secret_start", "score"
        return F.struct(*(span[name].alias(name) for name in field_names))

    return F.transform(F.filter(spans, should_keep), select_output_fields)


def _transition_indices(value: Column) -> Column:
    """Return the index of each character bigram in the flattened transition matrix."""

    def to_state_code(character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code.between(_FIRST_CODE, _OTHER_CODE), code).otherwise(
            _OTHER_CODE
        )

    def encode_bigrams(states: Column) -> Column:
        next_states = F.slice(states, 2, F.size(states))
        return F.transform(
            next_states, lambda next_state, i: states[i] * len(_STATES) + next_state
        )

    return let(
        F.transform(F.split(value, ""), lambda x: to_state_code(x) - _FIRST_CODE),
        encode_bigrams,
    )


def _transition_probabilities(counts: Mapping[tuple[str, str], int]) -> list[float]:
    """Return the smoothed transition matrix in row-major order.

    Half of each row's probability mass comes from transitions between character classes, so words
    in an unseen language still score as ordinary because they stay in lower case.
    """
    class_by_state = {
        state: char_class for char_class in _CHAR_CLASSES for state in char_class
    }
    class_counts = Counter()
    outgoing_counts = Counter()
    for (a, b), count in counts.items():
        class_counts[class_by_state[a], class_by_state[b]] += count
        outgoing_counts.update({a: count, class_by_state[a]: count})

    def estimate_probability(a: str, b: str) -> float:
        class_a = class_by_state[a]
        class_b = class_by_state[b]
        prior = (
            (class_counts[class_a, class_b] + 1)
            / (outgoing_counts[class_a] + len(_CHAR_CLASSES))
            / len(class_b)
        )
        return (prior + (counts.get((a, b), 0) + prior) / (outgoing_counts[a] + 1)) / 2

    return [estimate_probability(a, b) for a in _STATES for b in _STATES]


def _generate_identifiers(words: Column, seed: Column) -> Column:
    """Join the words into identifiers in common naming conventions, some including numbers."""
    capitalised = F.transform(words, lambda word: F.initcap(word))
    snake_case = F.array_join(words, "_")
    number = (seed % 20).cast("string")
    return F.array(
        snake_case,
        F.upper(snake_case),
        F.array_join(words, ""),
        F.array_join(capitalised, ""),
        F.concat(words[0], capitalised[1], capitalised[2], number),
        F.concat_ws(
            "-", words[0], (seed % 130 + 1900).cast("string"), number, words[1]
        ),
        F.concat_ws(
            "/", words[0], F.concat(F.lit("v"), number), words[1], capitalised[2]
        ),
    )


def _generate_random_strings(seed: Column) -> Column:
    """Generate pseudo-random hex, Base64, URL-safe Base64 and single-case alphanumeric strings."""
    digest = F.sha2(seed.cast("string"), 512)
    base64 = F.base64(F.unhex(F.substring(digest, 33, 96)))
    first_half = F.substring(base64, 1, 32)
    second_half = F.substring(base64, 33, 32)
    return F.array(
        F.when(seed % 4 == 0, F.upper(digest)).otherwise(digest).substr(1, 32),
        first_half,
        F.translate(second_half, "+/", "-_"),
        F.upper(F.translate(first_half, "+/", "")),
        F.lower(F.translate(second_half, "+/", "")),
    )
