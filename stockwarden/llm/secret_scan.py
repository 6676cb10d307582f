"""Detect secrets with regex patterns and character-level Markov models, using only built-in Spark functions.

One first-order model describes random strings and another ordinary identifiers. A long token is flagged
as a secret if it is much more likely under the first. Scanning is a projection and needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    get,
    initcap,
    inline,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    zip_with,
)

from stockwarden.llm.runtime import id_and_text, in_sample, text_or_empty
from stockwarden.session import collect_aggregates

# Span kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_RUN = "[0-9a-f]{24,}"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# State 0 represents both the start of a token and any character outside the alphabet.
_STATES = len(_ALPHABET) + 1
_SUM_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def _transitions(token: Column) -> Column:
    """Return the index of the transition from the previous state for each character of a token."""
    states = transform(
        split(token, ""), lambda character: position(character, lit(_ALPHABET))
    )
    return _let(
        states,
        lambda arr: transform(
            arr, lambda state, i: nvl(get(arr, i - 1), lit(0)) * _STATES + state
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Log-probability ratios (random strings over identifiers) for each of the 67 x 67 state transitions."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.1) -> "RandomnessModel":
        """Train both models on the `value` and `is_secret` columns, ignoring rows where either is null.

        Each model is interpolated with a uniform distribution, weighted by `smoothing`. Transitions from
        unseen states are uniform, so a model trained on no samples scores nothing as random.
        """
        transitions = samples.filter("is_secret IS NOT NULL AND value != ''").select(
            "is_secret", explode(_transitions(col("value"))).alias("step")
        )
        counts, state_totals = Counter(), Counter()
        for is_secret, transition, count in (
            transitions.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret, transition] = count
            state_totals[is_secret, transition // _STATES] += count

        def get_probability(is_secret: bool, transition: int) -> float:
            total = state_totals[is_secret, transition // _STATES]
            unsmoothed = counts[is_secret, transition] / total if total else 1 / _STATES
            return (1 - smoothing) * unsmoothed + smoothing / _STATES

        return cls(
            tuple(
                math.log(get_probability(True, i) / get_probability(False, i))
                for i in range(_STATES**2)
            )
        )

    def randomness(self, token: Column) -> Column:
        """Return a token's per-character log-likelihood ratio in nats. Positive values favour the random model."""
        ratios = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        total = aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )
        return try_divide(total, F.length(token))


def build_training_samples(docs: DataFrame, sample_bytes: int = 1 << 20) -> DataFrame:
    """Build synthetic training rows for an unlabelled corpus from a hash sample of about `sample_bytes` of text.

    Negative examples are three-word phrases joined in common identifier styles, so the identifier model
    learns the corpus's own languages. Positive examples are their digests in common key encodings.
    """
    total_bytes = (
        collect_aggregates(docs, size=F.sum(octet_length(text_or_empty())))["size"] or 1
    )
    sample = id_and_text(docs).filter(
        in_sample(struct("doc_id", "text"), sample_bytes / total_bytes)
    )
    phrases = regexp_extract_all(
        lower("text"), lit(r"(?<!\S)[a-z]+ [a-z]+ [a-z]+(?!\S)"), 0
    )
    phrase = col("phrase")
    digest = sha2("phrase", 256)
    identifiers = array(
        *(
            replace(phrase, lit(" "), lit(separator))
            for separator in ("_", "-", "/", "")
        ),
        replace(initcap(phrase), lit(" ")),
        upper(replace(phrase, lit(" "), lit("_"))),
        concat(
            replace(phrase, lit(" "), lit("_")),
            lit("_"),
            F.length(phrase).cast("string"),
        ),
    )
    encoded = base64(unhex(digest))
    secrets = array(
        digest, upper(digest), encoded, translate(encoded, "+/", "-_"), upper(encoded)
    )

    def pick_example(choices: Column, is_secret: bool) -> Column:
        value = rtrim(choices[pmod(F.hash(phrase), size(choices))], lit("="))
        return struct(value.alias("value"), lit(is_secret).alias("is_secret"))

    distinct_phrases = sample.select(explode(phrases).alias("phrase")).distinct()
    return distinct_phrases.select(
        inline(array(pick_example(identifiers, False), pick_example(secrets, True)))
    )


def _running_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, computed in small blocks because each append copies the array."""

    def prefix_sums(start: Column, items: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        starts = F.slice(prefix_sums(lit(0), totals), 1, size(blocks))
        sums = zip_with(
            starts,
            blocks,
            lambda start, block: F.slice(prefix_sums(start, block), 2, _SUM_BLOCK),
        )
        return flatten(sums)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_SUM_BLOCK))
        return transform(starts, lambda start: F.slice(items, start, _SUM_BLOCK))

    return _let(_let(values, split_into_blocks), accumulate_blocks)


def _pattern_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans matching `pattern`. `secret_length` gives a match's secret suffix length, or null to skip it."""
    rank = (*PATTERN_KINDS, MODEL_KIND).index(kind)

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": lit(rank),
            "kind": lit(kind),
            "end": end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _running_sums(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        spans = F.filter(
            zip_with(ends, lengths, build_span), lambda span: span["start"].isNotNull()
        )
        return when(
            exists(lengths, lambda length: length.isNotNull()), spans
        ).otherwise(array())

    def matches_to_spans(matches: Column) -> Column:
        return _let(
            transform(matches, lambda match: secret_length(match)),
            lambda lengths: locate(matches, lengths),
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_length: int = 20,
    min_randomness: float = 0.5,
    with_names: bool = False,
) -> Column:
    """Return the secrets in `text` as an array of (`kind`, `start`, `end`), in code points with exclusive ends.

    `assign` is a value of 6 or more characters assigned to a password, secret, token or API key. `access`
    is a cloud access key id, and `hex` is a run of 24 or more hexadecimal digits. `random` is a token of at
    least `min_length` characters that contains a letter and scores at least `min_randomness`. Spans of
    different kinds may overlap. They are sorted by start, then by kind in the order listed above.

    If `with_names` is set, an `assign` span covers the whole assignment, from the name to the end of the value.
    """

    def get_assignment_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT, 2))
        return when(
            length >= _MIN_ASSIGNED_CHARS, F.length(match) if with_names else length
        )

    def get_random_length(token: Column) -> Column:
        return when(
            token.rlike("[A-Za-z]") & (model.randomness(token) >= min_randomness),
            F.length(token),
        )

    spans = concat(
        _pattern_spans(text, "assign", _ASSIGNMENT, get_assignment_length),
        _pattern_spans(text, "access", _ACCESS_KEY, F.length),
        _pattern_spans(text, "hex", _HEX_RUN, F.length),
        _pattern_spans(
            text,
            MODEL_KIND,
            f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}",
            get_random_length,
        ),
    )
    return transform(
        sort_array(spans),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_randomness: float = 0.5,
    with_names: bool = False,
) -> DataFrame:
    """Scan each row's full text with `secret_spans` and return `doc_id` and `spans`.

    Null or empty text has no spans. All rows are scanned, including duplicates and rows with a null id.
    Empty input produces an empty result.
    """
    spans = secret_spans(col("text"), model, min_length, min_randomness, with_names)
    return id_and_text(docs).select("doc_id", spans.alias("spans"))
