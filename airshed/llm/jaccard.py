"""Exact Jaccard similarity self-join of documents on word shingles, using set-relation skipping.

1. Documents with identical shingle sets are collapsed into one set, identified by their smallest id.
2. Each set is indexed by its rarest shingles (prefix filtering); a similar set must share several of them.
3. A set that matches the least edited set of its longest posting list joins that set's *family*,
   and is stored as a small delta against that *base*. Any number of near-duplicates of a text then
   take one entry per list, and are grouped without pairwise comparisons.
4. Posting lists are probed in blocks, with size and position filters, to find candidate family pairs.
5. Only the two bases of a candidate pair are intersected; member overlaps are derived from the result.

Long lists are split into tiles and large families into packs, so no task collects an entire group.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.functions.sql import aliased_columns
from airshed.llm.rows import attach, resolve_duplicate_keys
from airshed.llm.set_relations import (
    CANDIDATES_SCHEMA,
    LINKS_SCHEMA,
    candidate_families,
    linked_packs,
)
from airshed.llm.shingles import (
    SHINGLES_PER_EXTRA,
    SUMMARY_SCHEMA,
    ShingleOrder,
    to_list_array,
    compute_shingle_sets,
)
from airshed.llm.task_memory import with_memory_cleanup
from airshed.llm.words import VALID_TEXT_EXPR, over_texts
from airshed.operators.components import connected_components
from airshed.operators.frames import with_columns, with_columns_no_pushdown
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import measure_table, create_snapshot, stage_to_parquet

# Packs hold fewer members when the sets are large: this many shingles count as one extra member.
_MEMBER_SHINGLES = 1000


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    def keep_max_text(df: DataFrame) -> DataFrame:
        packed = df.filter("doc_id IS NOT NULL").selectExpr(
            "doc_id", "text", "struct(*) AS whole"
        )
        deduplicated = packed.groupBy("doc_id").agg(
            *aliased_columns(whole="max_by(whole, struct(text, to_json(whole)))")
        )
        return deduplicated.select("whole.*").unionByName(df.filter("doc_id IS NULL"))

    return resolve_duplicate_keys(documents, "doc_id", keep_max_text)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``width`` words is
    one shingle. A null text, or one without words, has an empty set and no links. Rows are deduplicated
    by ``doc_id``, keeping the maximum text. A row with a null id has no links. Only ``doc_id`` and
    ``text`` are read, and empty input produces empty results.

    ``tile_entries`` and ``pack_members`` bound per-task memory and do not affect the results.
    """

    documents: DataFrame
    width: int = 5
    threshold: float = 0.8
    tile_entries: int = 1024
    pack_members: int = 256

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need a width of at least 1 and a threshold above 0 and at most 1."
            )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        members = self._members.select("set_id", "family")
        non_base_members = members.filter("set_id <> family")
        bases = non_base_members.selectExpr("family AS set_id").distinct()
        chained_bases = non_base_members.join(bases, "set_id", "left_semi")
        edges = (
            self._linked(self.candidates)
            .select("family", "other")
            .union(chained_bases)
            .toDF("a", "b")
        )
        family_components = create_snapshot(
            connected_components(edges).withColumnRenamed("node", "family")
        )

        labelled = with_columns(
            lookup_join(members, family_components, ["family"], "left"),
            component="coalesce(component, family)",
        )
        min_ids = create_snapshot(
            labelled.groupBy("component").agg(*aliased_columns(smallest="min(set_id)"))
        )
        id_mapping = (
            lookup_join(labelled, min_ids, ["component"])
            .filter("smallest <> set_id")
            .select("set_id", "smallest")
        )
        assigned = lookup_join(
            self._sets.select("doc_id", "size", "set_id"),
            create_snapshot(id_mapping),
            ["set_id"],
            "left",
        )
        return assigned.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(smallest, set_id) AS component_id"
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the exact number of other documents it links to.

        Document pairs are not materialised, but unlike :meth:`components` this evaluates all pairs within a family.
        """
        self_pairs = (
            self._members.filter("set_id <> family")
            .selectExpr("family", "family AS other")
            .distinct()
        )
        partial_counts = self._linked(self.candidates.union(self_pairs)).selectExpr(
            "inline(arrays_zip(set_ids, links))"
        )
        totals = create_snapshot(
            partial_counts.groupBy(col("set_ids").alias("set_id")).agg(
                *aliased_columns(links="sum(links)")
            )
        )
        doc_counts = lookup_join(
            self._sets.select("doc_id", "copies", "set_id"), totals, ["set_id"], "left"
        )
        return doc_counts.selectExpr(
            "doc_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )

    def deduplicated(self) -> DataFrame:
        """Return the document with the smallest id in each component, with its columns unchanged."""
        duplicate_ids = (
            self.components()
            .filter("doc_id <> component_id")
            .selectExpr("doc_id AS _dropped")
        )
        return attach(
            self._unique, create_snapshot(duplicate_ids), "left_anti", _dropped="doc_id"
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _unique(self) -> DataFrame:
        return _deduplicate_by_doc_id(self.documents)

    @cached_property
    def _sets(self) -> DataFrame:
        """One row per document, with its shingle set's ``size``, ``prefix``, ``set_id`` and number of ``copies``."""
        width = self.width
        ratio = self._ratio
        order = ShingleOrder.fit(self._unique, self.width)
        summary = over_texts(
            lambda texts: order.summarise(compute_shingle_sets(texts, width), ratio),
            SUMMARY_SCHEMA,
        )
        summaries = stage_to_parquet(
            self._unique.select("doc_id", summary.alias("summary")).select(
                "doc_id", "summary.*"
            )
        )

        keyed = with_columns(
            summaries, digest="IF(size > 0 AND doc_id IS NOT NULL, digest, NULL)"
        )
        digest_groups = (
            keyed.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(*aliased_columns(first="min(doc_id)", n="count(*)"))
        )
        joined = lookup_join(
            keyed, create_snapshot(digest_groups.filter("n > 1")), ["digest"], "left"
        )
        return with_columns(
            joined, set_id="bigint(coalesce(first, doc_id))", copies="coalesce(n, 1)"
        )

    def _with_texts(self, pairs: DataFrame, **id_columns: str) -> DataFrame:
        """Join texts onto materialised ``pairs``; each keyword maps an output column to a set id column.

        Few sets are needed, and a text is half the size of its shingle hashes, so texts are joined
        first and shingled afterwards. The join is salted for sets that appear in many pairs.
        """
        all_texts = self._unique.selectExpr("bigint(doc_id) AS id", "text")
        required_ids = create_snapshot(
            pairs.selectExpr(
                f"explode(array({', '.join(id_columns.values())})) AS id"
            ).distinct()
        )
        texts = stage_to_parquet(
            lookup_join(all_texts, required_ids, ["id"], "left_semi").selectExpr(
                "id", f"{VALID_TEXT_EXPR} AS text"
            )
        )

        joined = pairs
        salt_expr = f"pmod(xxhash64({', '.join(id_columns.values())}), salts)"
        for text_column, join_key in id_columns.items():
            salt_counts = create_snapshot(
                pairs.groupBy(join_key).agg(
                    *aliased_columns(salts=f"ceil(count(*) / {self.pack_members})")
                )
            )
            replicated = with_columns(
                lookup_join(texts.toDF(join_key, text_column), salt_counts, [join_key]),
                salt="explode(sequence(0L, salts - 1))",
            )
            salted = with_columns(
                lookup_join(joined, salt_counts, [join_key]), salt=salt_expr
            )
            joined = salted.join(replicated, [join_key, "salts", "salt"]).drop(
                "salts", "salt"
            )
        return joined

    def _sharing_enough(self, entries: DataFrame, group_key: str) -> DataFrame:
        """Drop the entries of sets or families that appear in too few shared posting lists to have a match.

        Unrelated texts occasionally share a rare shingle, and do so more often as the corpus grows.
        """
        min_match_size_expr = (
            f"min(size) * {self._ratio.numerator} DIV {self._ratio.denominator}"
        )
        staged = stage_to_parquet(entries)
        groups = staged.groupBy(group_key).agg(
            *aliased_columns(
                enough=f"count(*) > {min_match_size_expr} DIV {SHINGLES_PER_EXTRA}"
            )
        )
        return lookup_join(
            staged,
            create_snapshot(groups.filter("enough").select(group_key)),
            [group_key],
            "left_semi",
        )

    @cached_property
    def _index(self) -> DataFrame:
        """The inverted index, limited to posting lists that can hold the first common shingles of two similar sets.

        ``reach`` is the largest set size an entry can match if this is the pair's first common shingle.
        ``previous`` is the set's preceding shingle. ``favourite`` flags the set's longest posting list,
        preferring those in which it is indexed. ``support`` counts the set's long lists, and ``oddity``
        is the fraction of rarer shingles before and among them, which are the ones that edits introduce.
        """
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator

        def build_reach_expr(position: str) -> str:
            return f"(size - ({position})) * {numerator + denominator} DIV {numerator} - size"

        distinct_sets = self._sets.filter("doc_id = set_id")
        postings = distinct_sets.selectExpr(
            "set_id", "size", "posexplode(prefix) AS (position, shingle)"
        )
        in_index_prefix_expr = f"bool_or({build_reach_expr(f'position - size DIV {SHINGLES_PER_EXTRA}')} >= size)"
        list_stats = postings.groupBy("shingle").agg(
            *aliased_columns(length="count(*)", early=in_index_prefix_expr)
        )
        eligible_lists = measure_table(
            stage_to_parquet(list_stats.filter("length > 1 AND early").drop("early"))
        )

        set_window = "OVER (PARTITION BY set_id)"
        entries = with_columns(
            self._sharing_enough(
                lookup_join(postings, eligible_lists, ["shingle"]), "set_id"
            ),
            reach=build_reach_expr("position"),
            previous="lag(shingle, 1, 0L) OVER (PARTITION BY set_id ORDER BY position)",
            favourite=f"shingle = max_by(shingle, struct({build_reach_expr('position')} >= size, length, shingle)) {set_window}",
            typical=f"2 * length >= max(length) {set_window}",
        )
        support_expr = f"count_if(typical) {set_window}"
        rare_fraction_expr = (
            f"(max(IF(typical, position, 0)) {set_window} + 1 - {support_expr}) / size"
        )
        return stage_to_parquet(
            with_columns(entries, support=support_expr, oddity=rare_fraction_expr).drop(
                "typical"
            )
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Every indexed set with its ``family``, ``pack``, and the shingles ``gained`` and ``lost`` relative to the base."""
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        base_expr = "min(struct(oddity, -support, set_id AS family, size AS base_size))"
        indexed_sets = self._index.filter("favourite").select(
            "set_id", "size", "shingle"
        )
        # Forming a family from only two sets saves no work.
        frequent_shingles = create_snapshot(
            self._index.filter("favourite AND length > 2").select("shingle").distinct()
        )
        base_by_shingle = (
            lookup_join(self._index, frequent_shingles, ["shingle"], "left_semi")
            .groupBy("shingle")
            .agg(*aliased_columns(head=base_expr))
        )
        bases = create_snapshot(
            base_by_shingle.select("shingle", "head.family", "head.base_size")
        )
        size_filter = f"set_id <> family AND least(size, base_size) * {denominator} >= greatest(size, base_size) * {numerator}"
        candidate_members = stage_to_parquet(
            lookup_join(indexed_sets, bases, ["shingle"])
            .filter(size_filter)
            .select("set_id", "size", "family")
        )

        pack_count_expr = (
            f"ceil(sum(1 + size / {_MEMBER_SHINGLES}) / {self.pack_members})"
        )
        pack_counts = create_snapshot(
            candidate_members.groupBy("family").agg(
                *aliased_columns(packs=f"least({pack_count_expr}, count(*))")
            )
        )
        assigned = with_columns(
            lookup_join(candidate_members, pack_counts, ["family"]),
            pack="pmod(xxhash64(set_id), packs)",
        )
        texts = self._with_texts(assigned, shingles="set_id", base="family")
        width = self.width
        to_shingles = partial(
            over_texts,
            lambda batch: to_list_array(compute_shingle_sets(batch, width)),
            "array<bigint>",
        )
        set_pairs = texts.withColumns(
            {name: to_shingles(column=name) for name in ("shingles", "base")}
        )

        deltas = with_columns_no_pushdown(
            set_pairs,
            gained="array_except(shingles, base)",
            lost="array_except(base, shingles)",
        )
        verified_members = deltas.filter(
            f"(size - size(gained)) * {denominator} >= (size + size(lost)) * {numerator}"
        )
        copy_counts = (
            self._sets.filter("doc_id = set_id")
            .select("set_id", "copies")
            .join(indexed_sets, "set_id", "left_semi")
        )
        members = copy_counts.join(
            verified_members.select("set_id", "family", "pack", "gained", "lost"),
            "set_id",
            "left",
        )
        singleton_defaults = {
            "family": "set_id",
            "pack": "0",
            "gained": "array()",
            "lost": "array()",
        }
        return stage_to_parquet(
            with_columns(
                members,
                **{
                    name: f"coalesce({name}, {value})"
                    for name, value in singleton_defaults.items()
                },
            )
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate pairs ``(family, other)`` to verify; their count determines the join's cost beyond its scans.

        A family's posting list entry uses the least restrictive filter bounds of its members.
        """
        common_previous_expr = "IF(min(previous) = max(previous), min(previous), 0)"
        families = measure_table(self._members.select("set_id", "family"))
        by_family = lookup_join(self._index, families, ["set_id"]).groupBy(
            "shingle", "family"
        )
        entries = stage_to_parquet(
            by_family.agg(
                *aliased_columns(
                    size="min(size)", reach="max(reach)", previous=common_previous_expr
                )
            )
        )

        aggregations = aliased_columns(
            probes="count(*)",
            targets="count_if(reach >= size)",
            previous=common_previous_expr,
        )
        list_stats = entries.groupBy("shingle").agg(*aggregations).filter("probes > 1")
        # If all entries share the same previous shingle, its posting list already covers their pairs.
        column_count_expr = f"IF(previous = 0, ceil(targets / {self.tile_entries}), 0)"
        grids = list_stats.select(
            "shingle",
            *aliased_columns(
                rows=f"ceil(probes / {self.tile_entries})", columns=column_count_expr
            ),
        )
        shared_entries = lookup_join(
            entries, measure_table(stage_to_parquet(grids)), ["shingle"]
        )
        eligible_entries = self._sharing_enough(shared_entries, "family").filter(
            "columns > 0"
        )

        # Each entry probes every tile in its grid row and is indexed in every tile of its grid column.
        assigned = with_columns(
            eligible_entries,
            row="pmod(xxhash64(family), rows)",
            column="pmod(xxhash64(family, 1), columns)",
        )
        row_tiles_expr = (
            "transform(sequence(0L, columns - 1), y -> struct(row AS x, y AS y))"
        )
        column_tiles_expr = (
            "transform(sequence(0L, rows - 1), x -> struct(x AS x, column AS y))"
        )
        tiled = assigned.selectExpr(
            "*",
            f"inline(IF(reach >= size, array_union({row_tiles_expr}, {column_tiles_expr}), {row_tiles_expr}))",
        )
        entry_expr = "struct(family, size, reach, previous, x = row AS probing, y = column AND reach >= size AS indexed)"
        tiles = tiled.groupBy("shingle", "x", "y").agg(
            *aliased_columns(entries=f"collect_list({entry_expr})")
        )
        return stage_to_parquet(
            tiles.select("entries")
            .mapInArrow(with_memory_cleanup(candidate_families), CANDIDATES_SCHEMA)
            .distinct()
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate family pairs, one pair of packs at a time."""
        members = aliased_columns(
            members="sort_array(collect_list(struct(set_id, copies, gained, lost)))"
        )
        packs = create_snapshot(self._members.groupBy("family", "pack").agg(*members))
        other_packs = packs.subset(
            lambda df: df.toDF("other", "its_pack", "its_members")
        )
        pairs_with_bases = self._with_texts(pairs, base="family", its_base="other")
        pack_pairs = lookup_join(
            lookup_join(pairs_with_bases, packs, ["family"]), other_packs, ["other"]
        )
        unique_pairs = pack_pairs.filter("family <> other OR pack <= its_pack")
        same_pack_expr = "family = other AND pack = its_pack AS same"
        comparisons = unique_pairs.selectExpr(
            "family",
            "other",
            same_pack_expr,
            "members",
            "its_members",
            "base",
            "its_base",
        )
        return comparisons.mapInArrow(
            with_memory_cleanup(
                partial(linked_packs, width=self.width, threshold=self._ratio)
            ),
            LINKS_SCHEMA,
        )
