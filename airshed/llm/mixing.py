"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents.

Uses only built-in functions. Documents are never shuffled by source, so a dominant source causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.sql import literal, format_literals, aliased_columns
from airshed.llm.rows import attach
from airshed.operators.frames import with_columns
from airshed.operators.running import with_exclusive_running_total
from airshed.sources.scratch import Snapshot, checkpoint, create_snapshot

# Number of words in a text. In Java regexes, whitespace is only the space and code points 9 to 13.
WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, r'\S+'), 0))"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default``."""
    when_clauses = "".join(
        f" WHEN source <=> {literal(name)} THEN {literal(float(w))}"
        for name, w in weights.items()
    )
    default_expr = literal(float(default))
    return lambda sources: with_columns(
        sources,
        weight=(
            f"CASE{when_clauses} ELSE {default_expr} END" if weights else default_expr
        ),
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_running_total(
            sources, ["source IS NULL", "source"], "1", "place"
        )
        return with_columns(
            ranked,
            weight=f"array({format_literals(map(float, weights))})[place % {len(weights)}]",
        ).drop("place")

    return assign_weights


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for the scale at which ``least(scale * weight, ceiling)`` sums to the word budget.

    Each iteration fixes the sources that reached their cap and redistributes the rest, so the scale never decreases.
    """
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped_expr = f"weight * {literal(scale)} >= ceiling"
        [(capped_count, remaining_budget, uncapped_weight)] = sources.selectExpr(
            f"count_if({is_capped_expr})",
            f"sum(source_size) * {literal(volume)} - sum(IF({is_capped_expr}, ceiling, 0))",
            f"sum(IF({is_capped_expr}, 0, weight))",
        ).collect()
        if capped_count == prev_capped_count or not uncapped_weight:
            return scale
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def _null_safe_source_key(source: str) -> str:
    """Build a null-safe join key expression, so the null source matches like any other."""
    return f"coalesce(concat('=', {source}), '')"


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with each source's ``source_size`` and ``target`` in words, and the resulting sampling ``rate``."""

    rates: Snapshot
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weight_fn: WeightFunction,
        volume: float = 1.0,
        max_rate: float = 4.0,
        seed: int = 0,
    ) -> Mixture:
        """Allocate ``volume`` times the total word count across the sources by weight.

        Each target is capped at ``max_rate`` times its source's size; the excess is redistributed by weight.
        Null sources count as one source. A null text has no words, and a source without words or
        without a positive weight gets a target of zero.
        """
        source_sizes = checkpoint(
            documents.groupBy("source").agg(
                *aliased_columns(source_size=f"sum({WORD_COUNT_EXPR})")
            )
        )
        ceiling_expr = f"source_size * {literal(float(max_rate))}"
        sources = checkpoint(
            with_columns(
                weight_fn(source_sizes),
                weight="greatest(weight, 0)",
                ceiling=ceiling_expr,
            )
        )
        target_expr = f"least(weight * {literal(_solve_words_per_weight(sources, float(volume)))}, ceiling)"
        rate_expr = f"coalesce(try_divide({target_expr}, source_size), 0)"
        rate_columns = aliased_columns(
            _source=_null_safe_source_key("source"),
            source_size="source_size",
            target=target_expr,
            rate=rate_expr,
        )
        return cls(create_snapshot(sources.select(*rate_columns)), seed)

    def count_copies(self, documents: DataFrame) -> DataFrame:
        """Set ``source_size``, ``target``, ``rate`` and ``copies`` on every row, including rows that are not sampled.

        A row gets ``floor(rate)`` copies, plus one with probability equal to the fractional part of ``rate``.
        Sampling uses a hash of the seed and ``doc_id`` (or the text, if the id is null), so it is deterministic
        across reruns and duplicate rows. Rows whose source is not in the plan get zero copies.
        """
        docs_with_rates = attach(
            documents, self.rates, "left", _source=_null_safe_source_key("source")
        )
        return with_columns(docs_with_rates, copies=self._copies())

    def emit(self, documents: DataFrame) -> DataFrame:
        """Repeat each row the number of times given by :meth:`count_copies`, with its columns unchanged."""
        docs_with_counts = self.count_copies(
            documents.selectExpr("doc_id", "source", "text", "struct(*) AS whole")
        )
        return docs_with_counts.selectExpr(
            "whole", "explode(array_repeat(0, copies))"
        ).select("whole.*")

    def _copies(self) -> str:
        digest_expr = f"md5(concat('{self.seed}:', coalesce(string(doc_id), text, '')))"
        uniform_expr = f"bigint(conv(left({digest_expr}, 13), 16, 10)) / {16**13}"
        return (
            f"coalesce(int(floor(rate)) + int({uniform_expr} < rate - floor(rate)), 0)"
        )
