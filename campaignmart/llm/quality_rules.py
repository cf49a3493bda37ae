"""Rule-based quality filtering with per-document rule results, using only built-in Spark functions.

Text metrics are computed once per document, and each rule is evaluated once and stored as a bit in ``failed_rules``.
A policy is a mask over those bits, so stored results can be used to apply any policy version or run rule ablations
without rereading the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.expressions import let, with_struct_fields
from campaignmart.llm.words import WORD, split_words

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Matches the bulk of a typical text. Stripped first, so symbols, capitals and non-letters are counted on far less data.
_PLAIN_CHARACTERS = r"[a-z\x20\x09-\x0D]+"

# Failure condition for each rule. Append only: a rule's position is its bit index, which stored results depend on.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "stuttering": "100 * n_echo_words > 30 * n_words",
}

MEASUREMENTS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",  # non-blank lines
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by n-grams that occur more than once in the text
    "n_echo_words",  # words identical to the preceding word
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum({rule_bit(name) for name in self.rules})

    def rejects(self) -> Column:
        """Return a predicate that is true for rows that fail any rule in this policy."""
        return F.col("failed_rules").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "mostly_capitals",
        "stuttering",
    ),
)


def rule_bit(name: str) -> int:
    """Return a rule's bit flag in ``failed_rules``."""
    return 1 << list(RULES).index(name)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add the full-text :data:`MEASUREMENTS` and the ``failed_rules`` bitmask to each row, without a shuffle.

    Null or empty text gets 0 for every metric and fails only ``too_few_words``. Each row is evaluated independently
    using only its text, so duplicate rows are preserved and empty input produces empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    residual_chars = F.regexp_replace(text, _PLAIN_CHARACTERS, "")
    parts = F.struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        residual_chars.alias("marks"),
    )
    metrics_df = with_struct_fields(
        docs, let(parts, _compute_measurements), MEASUREMENTS
    )
    bits = [
        F.when(F.expr(condition), rule_bit(name)).otherwise(0).cast("long")
        for name, condition in RULES.items()
    ]
    return metrics_df.withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version`` for the given policy."""
    return rule_results.withColumns(
        {"kept": ~policy.rejects(), "policy_version": F.lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return evaluate_rules(packed).filter(~policy.rejects()).select("row.*")


def rule_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY)
) -> DataFrame:
    """Count, per policy and rule, documents that fail the rule and documents kept at baseline, with it and without it.

    The input is first aggregated to one count per distinct bitmask. Empty input produces empty output.
    """
    mask_counts = rule_results.groupBy("failed_rules").agg(F.count("*").alias("docs"))
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(name in policy.rules).alias("in_policy"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(rule_bit(name)).cast("long").alias("bit"),
        )
        for policy in policies
        for name in RULES
    ]
    conditions = {
        "n_failed": "failed_rules & bit != 0",
        "n_kept": "failed_rules & mask = 0",
        "n_kept_with": "failed_rules & (mask | bit) = 0",
        "n_kept_without": "failed_rules & mask & ~bit = 0",
    }
    return (
        mask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule", "in_policy")
        .agg(
            *(
                F.expr(f"sum(if({condition}, docs, 0))").alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _compute_measurements(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    residual_chars = parts["marks"]

    def build_metrics(word_chars: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(residual_chars, F.lit(SYMBOLS)),
            "n_letters": word_chars
            - F.length(F.regexp_replace(residual_chars, r"[\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(residual_chars, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(metrics[name].cast("long").alias(name) for name in MEASUREMENTS)
        )

    return let(F.length(F.concat_ws("", words)), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Only n-grams with matching hashes are compared as strings, so hash collisions cost time but never affect the count.
    """

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicate_starts(
            F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.get(hashes, i)
        )
        starts = _find_duplicate_starts(candidates, get_ngram)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(starts, _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(ngrams: Column, n: int = 1) -> Column:
    """Hash each ``REPEAT_WINDOW``-word window by recursively combining pairs, given one value per ``n``-gram."""
    step = min(n, REPEAT_WINDOW - n)
    count = F.size(ngrams) - step
    combined = F.zip_with(
        F.slice(ngrams, 1, count),
        F.slice(ngrams, step + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )
    return (
        combined
        if n + step == REPEAT_WINDOW
        else let(combined, lambda hashes: _window_hashes(hashes, n + step))
    )


def _find_duplicate_starts(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the start offsets whose ``key_fn`` value is not unique, in ascending order."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["value"] == prev_entry["value"]) | (
                entry["value"] == next_entry["value"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    entries = F.transform(
        starts,
        lambda start: F.struct(key_fn(start).alias("value"), start.alias("start")),
    )
    return let(F.sort_array(entries), find_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, truncating each at the next one's start to avoid double counting."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
