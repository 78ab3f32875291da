"""Exact and near-duplicate line removal for a corpus, using only DataFrame operations.

Each distinct line gets a MinHash signature of its character shingles. Lines that agree on a band of the signature
share an LSH bucket, and are linked if their exact Jaccard similarity meets the threshold. Union-find groups the links
into connected components, and only the first line of each component is kept.

To avoid comparing all pairs in a bucket, each line is first compared with the bucket's most central line and joins its
cluster if they are similar. Lines in a cluster are already connected, so only cross-cluster pairs remain to be
compared. A bitmap filter prunes most dissimilar pairs before their shingle sets are intersected. This yields the same
components as comparing all pairs. Templated lines can fill a bucket without meeting the threshold; when there are many,
prefix filtering keeps only the candidates that share a rare shingle, which every similar pair does.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.llm.columns import (
    threshold_to_fraction,
    left_join_columns,
    document_key,
    let,
    meets_jaccard_threshold,
    unique_column_name,
)
from tunemill.llm.union_find import find_component_roots, flatten
from tunemill.operators.skew import HotKeys, salted_join, tiled_join
from tunemill.scratch import Workspace, free_shuffle_files

# Lines are encoded as fixed-width UTF-32, so a shingle can be sliced without scanning the preceding characters.
_BYTES_PER_CHAR = 4
# The aggregation's per-row key lookup costs more than hashing a shingle, so each row batches several shingles.
_SHINGLES_PER_ROW = 8
_BITMAP_WORDS = 16
# Sample one in this many lines to detect hot buckets. This affects how a bucket is counted, never the count itself.
_LINES_PER_PROBE = 16
# Buckets with more lines than this outside their largest cluster are prefix-filtered before pairs are generated.
_FEW_RIVALS = 256


@dataclass(frozen=True)
class LineMatching:
    """Lines match if the Jaccard similarity of their ``shingle``-character n-grams is at least ``threshold``.

    A line shorter than a shingle counts as one shingle. With the default bands, a pair exactly at the threshold shares
    a bucket with about 99.6% probability, regardless of line length. Lines and shingles are identified by 64-bit hashes.
    """

    shingle: int = 10
    threshold: float = 0.75
    n_bands: int = 10
    band_size: int = 3

    def shingles(self, line: Column) -> Column:
        """Return the shingle hashes of a line, including duplicates."""

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), self._last_start(encoded), F.lit(_BYTES_PER_CHAR)
            )
            return F.transform(starts, lambda start: self._shingle_at(encoded, start))

        return let(_encode_utf32(line), hash_shingles)

    def buckets(self, docs: DataFrame) -> DataFrame:
        """Return the LSH ``buckets``, one per band, of every distinct ``line`` in the documents.

        Uses one permutation hashing (Li, Owen and Zhang, 2012). The top bits of a shingle's hash select its bin, and
        each signature entry is the minimum hash in one bin, or in a fallback bin if that one is empty.
        """
        signature_length = self.n_bands * self.band_size
        bin_bits = max((signature_length - 1).bit_length(), 1)
        bin_minima = _compute_bin_minima(self._shingle_rows(docs), bin_bits)
        signatures = bin_minima.select(
            "line", _densify_bins(F.col("minima"), bin_bits).alias("signature")
        )
        entries = [F.col("signature")[i] for i in range(signature_length)]
        buckets = (
            F.xxhash64(F.lit(band), *entries[band :: self.n_bands])
            for band in range(self.n_bands)
        )
        return signatures.select("line", F.array(*buckets).alias("buckets"))

    def _shingle_rows(self, docs: DataFrame) -> DataFrame:
        """Return each ``line`` with its shingles, several per row. The last row is padded with the last shingle."""
        starts = (
            F.least(F.col("start") + i * _BYTES_PER_CHAR, "last")
            for i in range(_SHINGLES_PER_ROW)
        )
        shingles = (
            self._shingle_at(F.col("wide"), start).alias(f"shingle_{i}")
            for i, start in enumerate(starts)
        )
        return (
            docs.select(F.explode(_split_lines()).alias("content"))
            .filter(_has_content(F.col("content")))
            .select(
                F.xxhash64("content").alias("line"),
                _encode_utf32(F.col("content")).alias("wide"),
            )
            .withColumn("last", self._last_start(F.col("wide")))
            .withColumn(
                "start",
                F.explode(
                    F.sequence(
                        F.lit(1), "last", F.lit(_SHINGLES_PER_ROW * _BYTES_PER_CHAR)
                    )
                ),
            )
            .select("line", *shingles)
        )

    def _last_start(self, encoded: Column) -> Column:
        return F.greatest(
            F.length(encoded) - (_BYTES_PER_CHAR * self.shingle - 1), F.lit(1)
        )

    def _shingle_at(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(encoded, start, _BYTES_PER_CHAR * self.shingle))


def deduplicate_lines(
    docs: DataFrame, matching: LineMatching = LineMatching(), drop_emptied: bool = False
) -> DataFrame:
    """Remove from each ``text`` the lines that match an earlier line, either directly or transitively.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by position. Blank lines and null or empty
    texts are always kept. Rows with the same id and text are treated as one document and get the same result; different
    texts with the same id are ordered by hash. All other columns pass through regardless of name, and empty input gives
    empty output. With ``drop_emptied``, documents that had content and lost all of it are dropped. Very long texts and
    lines are hashed and compared without truncation, in time linear in their length.
    """
    kept_col = unique_column_name(docs, "kept")
    joined = left_join_columns(
        docs, document_key(), _find_lines_to_keep(docs, matching).toDF("doc", kept_col)
    )
    if drop_emptied:
        joined = joined.filter(
            F.col(kept_col).isNotNull() | ~_has_content(F.coalesce("text", F.lit("")))
        )
    return joined.withColumn(
        "text", let(_split_lines(), lambda lines: _rebuild_text(lines, F.col(kept_col)))
    ).drop(kept_col)


def deduplicate_lines_with_counts(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return ``doc_id`` and ``text`` as in :func:`deduplicate_lines`, plus ``n_lines`` (non-blank) and ``n_removed``."""
    joined = left_join_columns(
        docs.select("doc_id", "text"),
        document_key(),
        _find_lines_to_keep(docs, matching),
    )
    n_lines = F.coalesce(
        F.array_size(F.filter("lines", lambda line: _has_content(line))), F.lit(0)
    ).cast("long")
    return (
        joined.withColumn("lines", _split_lines())
        .withColumns(
            {"text": _rebuild_text(F.col("lines"), F.col("kept")), "n_lines": n_lines}
        )
        .selectExpr(
            "doc_id",
            "text",
            "n_lines",
            "n_lines - coalesce(array_size(kept), 0) AS n_removed",
        )
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_content(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(r"\S")


def _encode_utf32(line: Column) -> Column:
    return F.encode(F.make_valid_utf8(line), "UTF-32")


def _compute_bin_minima(shingle_rows: DataFrame, bin_bits: int) -> DataFrame:
    """Return each ``line`` with its ``minima``: the minimum shingle hash per bin, or null for an empty bin."""
    bin_exprs = {
        shingle: f"int({shingle} >>> {64 - bin_bits})"
        for shingle in shingle_rows.columns[1:]
    }
    bin_mask = " | ".join(
        f"shiftleft(1L, {bin_expr})" for bin_expr in bin_exprs.values()
    )

    def min_in_bin(bin_index: int) -> Column:
        in_bin = ", ".join(
            f"if({bin_expr} = {bin_index}, {shingle}, NULL)"
            for shingle, bin_expr in bin_exprs.items()
        )
        # The filter is only an optimisation: it lets a row skip the bins that none of its shingles fall in.
        return F.expr(
            f"min(least({in_bin})) FILTER (WHERE touched & shiftleft(1L, {bin_index}) <> 0)"
        )

    minima = F.array(*map(min_in_bin, range(2**bin_bits)))
    return (
        shingle_rows.withColumn("touched", F.expr(bin_mask))
        .groupBy("line")
        .agg(minima.alias("minima"))
    )


def _densify_bins(minima: Column, bin_bits: int) -> Column:
    """Fill each empty bin from the first non-empty bin in its own random probe order (Shrivastava, 2017).

    Each empty bin thus resamples the line's shingles, so the bands of a short line miss a match independently.
    """
    probe_masks = random.Random(0).sample(range(1, 2**bin_bits), 2**bin_bits - 1)
    return F.transform(
        minima,
        lambda min_hash, i: F.coalesce(
            min_hash, *(minima[i.bitwiseXOR(mask)] for mask in probe_masks)
        ),
    )


def _rebuild_text(lines: Column, kept_indices: Column) -> Column:
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~_has_content(line), i))
    )
    indices = F.sort_array(
        F.coalesce(F.concat(kept_indices, blank_indices), blank_indices)
    )
    rebuilt_text = F.array_join(F.transform(indices, lambda i: lines[i]), "\n")
    return F.when(
        F.array_size(kept_indices) == F.array_size(lines), F.col("text")
    ).otherwise(rebuilt_text)


def _find_lines_to_keep(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the ``kept`` line indices for each ``doc`` that retains any content."""
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        line_buckets, n_lines = workspace.counted(matching.buckets(docs))
        free_shuffle_files(spark)
        collisions, hot_buckets = _find_bucket_collisions(
            workspace, line_buckets, n_lines * matching.n_bands
        )
        workspace.release(line_buckets)
        free_shuffle_files(spark)
        lines = workspace.table(_get_distinct_lines(docs))
        with_content, n_candidates = workspace.counted(
            _join_line_content(collisions.join(lines, "line"), docs)
        )
        free_shuffle_files(spark)
        candidates = workspace.table(
            with_content.join(
                _compute_bitmaps(with_content, matching).hint("shuffle_hash"), "line"
            )
        )
        workspace.release(collisions, with_content)

        first_occurrences = _find_component_first_occurrences(
            workspace, candidates, n_candidates, hot_buckets, matching
        )
        kept_positions = (
            lines.join(candidates.hint("shuffle_hash"), "line", "left_anti")
            .select("first")
            .union(first_occurrences)
        )
        kept_by_doc = workspace.table(
            kept_positions.groupBy("first.doc").agg(
                F.collect_list("first.number").alias("kept")
            )
        )
        free_shuffle_files(spark)
        return workspace.keep(kept_by_doc)


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its ``first`` occurrence (``doc``, ``number``) and its count, ``n_copies``."""
    hashes = F.transform(
        _split_lines(), lambda line: F.when(_has_content(line), F.xxhash64(line))
    )
    return (
        docs.select(document_key().alias("doc"), hashes.alias("lines"))
        .select("doc", F.posexplode_outer("lines").alias("number", "line"))
        .filter(F.col("line").isNotNull())
        .select("line", F.struct("doc", "number").alias("place"))
        .groupBy("line")
        .agg(F.min("place").alias("first"), F.count("*").alias("n_copies"))
    )


def _find_bucket_collisions(
    workspace: Workspace, line_buckets: DataFrame, n_members: int
) -> tuple[DataFrame, HotKeys]:
    """Return the lines that share a bucket, with their shared ``buckets`` and total bucket size, and the hot buckets.

    Non-hot buckets are counted in one shuffle. Hot buckets, at most a few per task, are counted map-side and broadcast.
    """
    members = line_buckets.select("line", F.explode("buckets").alias("bucket"))
    sampled = members.filter(F.col("line") % _LINES_PER_PROBE == 0).groupBy(
        F.col("bucket").alias("hot_key")
    )
    hot = HotKeys.from_counts(
        sampled.agg((F.count("*") * _LINES_PER_PROBE).alias("n_rows")), n_members
    )
    non_hot_members, hot_members = hot.split(members, "bucket")
    with_counts = non_hot_members.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    if hot_members is not None:
        with_counts = with_counts.unionByName(
            hot_members.join(
                F.broadcast(hot_members.groupBy("bucket").count()), "bucket"
            )
        )
    collisions = (
        with_counts.filter("count > 1")
        .groupBy("line")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )
    return workspace.table(collisions), hot


def _join_line_content(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each line's ``content`` in its first document, and compute its ``centrality`` score.

    The line that others are variants of has the most bucket collisions, and tends to have the most exact duplicates.
    """
    tie_break = 1 - 1 / (F.col("n_copies") + 0.5 + F.col("line") / 2.0**64)
    line_info = F.struct(
        "line", "first", "buckets", (F.col("company") + tie_break).alias("centrality")
    )
    by_doc = lines.groupBy("first.doc").agg(F.collect_list(line_info).alias("wanted"))
    texts = docs.select(document_key().alias("doc"), "text")
    with_content = let(
        _split_lines(),
        lambda doc_lines: F.transform(
            "wanted",
            lambda line: line.withField("content", doc_lines[line["first"]["number"]]),
        ),
    )
    return (
        texts.join(by_doc.hint("shuffle_hash"), "doc")
        .select(F.inline(with_content))
        .dropDuplicates(["line"])
    )


def _find_component_first_occurrences(
    workspace: Workspace,
    candidates: DataFrame,
    n_candidates: int,
    hot_buckets: HotKeys,
    matching: LineMatching,
) -> DataFrame:
    """Return the ``first`` occurrence in each connected component of matching lines."""
    members = workspace.table(
        _pair_with_bucket_centres(candidates, hot_buckets).hint("rebalance")
    )
    centre_matches = _verify_candidate_pairs(workspace, members, candidates, matching)
    leaders, _ = flatten(
        workspace,
        centre_matches.groupBy("line").agg(F.max_by("other", "centrality")),
        n_candidates,
    )
    with_leaders = candidates.join(
        leaders.selectExpr("node AS line", "root AS leader"), "line", "left"
    )
    clusters = workspace.table(
        with_leaders.selectExpr("line", "nvl(leader, line) AS leader", "first").hint(
            "rebalance"
        )
    )

    clustered_members = members.join(clusters, "line").select(
        "bucket", "line", "leader"
    )
    cross_cluster_pairs = _find_cross_cluster_pairs(
        workspace, clustered_members, hot_buckets, candidates, matching
    )
    matches = centre_matches.union(
        _verify_candidate_pairs(workspace, cross_cluster_pairs, candidates, matching)
    )
    edges = salted_join(
        matches, clusters.selectExpr("line AS other", "leader AS b"), "other"
    )
    roots = find_component_roots(
        edges.join(clusters.selectExpr("line", "leader AS a"), "line")
    ).toDF("leader", "root")
    first_per_cluster = (
        clusters.groupBy("leader")
        .agg(F.min("first").alias("first"))
        .join(roots, "leader", "left")
    )
    return (
        first_per_cluster.groupBy(F.coalesce("root", "leader"))
        .agg(F.min("first").alias("first"))
        .select("first")
    )


def _verify_candidate_pairs(
    workspace: Workspace,
    pairs: DataFrame,
    candidates: DataFrame,
    matching: LineMatching,
) -> DataFrame:
    """Return the (``line``, ``other``) pairs that meet the exact Jaccard threshold, with ``other``'s ``centrality``."""
    pairs, n_pairs = workspace.counted(
        pairs.select("line", "other").distinct().hint("rebalance")
    )
    joined = salted_join(
        pairs.join(candidates.select("line", "content", "size", "bitmap"), "line"),
        candidates.selectExpr(
            "line other",
            "content other_content",
            "size other_size",
            "bitmap other_bitmap",
            "centrality",
        ),
        "other",
        hot=HotKeys.of(pairs, "other", n_pairs),
    )
    intersection = F.array_intersect(
        matching.shingles(F.col("content")), matching.shingles(F.col("other_content"))
    )
    is_match = meets_jaccard_threshold(
        threshold_to_fraction(matching.threshold),
        F.size(intersection).cast("long"),
        F.col("size") + F.col("other_size"),
    )
    matches = joined.filter(F.when(_passes_bitmap_filter(matching), is_match)).select(
        "line", "other", "centrality"
    )
    return workspace.table(matches.hint("rebalance"))


def _passes_bitmap_filter(matching: LineMatching) -> Column:
    """Return whether ``size`` and ``bitmap`` allow a match with ``other_size`` and ``other_bitmap``."""
    # Each differing bit implies a shingle that only one line has, giving a lower bound on the symmetric difference.
    word_distances = (
        f"double(bit_count(bitmap[{word}] ^ other_bitmap[{word}]))"
        for word in range(_BITMAP_WORDS)
    )
    hamming_distance = F.expr(" + ".join(word_distances))
    total_size = F.col("size") + F.col("other_size")
    return meets_jaccard_threshold(
        threshold_to_fraction(matching.threshold),
        F.least("size", "other_size", (total_size - hamming_distance) / 2),
        total_size,
    )


def _pair_with_bucket_centres(candidates: DataFrame, hot: HotKeys) -> DataFrame:
    """Pair the lines in each ``bucket`` with its most central line, returned as ``other``."""
    members = candidates.select(
        "line", "centrality", F.explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "line"))["line"].alias("other")
    )
    return salted_join(members.drop("centrality"), centres, "bucket", hot=hot).filter(
        "line <> other"
    )


def _find_cross_cluster_pairs(
    workspace: Workspace,
    members: DataFrame,
    hot: HotKeys,
    candidates: DataFrame,
    matching: LineMatching,
) -> DataFrame:
    """Return the candidate (``line``, ``other``) pairs that share a ``bucket`` but not a cluster ``leader``."""
    multi_cluster_members = salted_join(
        members, _find_multi_cluster_buckets(members), "bucket", hot=hot
    )
    with_bitmaps = multi_cluster_members.join(
        candidates.select("line", "size", "bitmap"), "line"
    ).hint("rebalance")
    is_oversized = F.col("n_rivals") > _FEW_RIVALS
    members_to_pair, metrics = workspace.measured(
        with_bitmaps, n_crowded=F.count_if(is_oversized)
    )
    if metrics["n_crowded"]:
        lines_to_filter = (
            members_to_pair.filter(is_oversized).select("line", "leader").distinct()
        )
        prefix_buckets = _bucket_by_rare_shingles(
            workspace, lines_to_filter.join(candidates, "line"), matching
        )
        prefix_candidates = (
            salted_join(
                prefix_buckets, _find_multi_cluster_buckets(prefix_buckets), "bucket"
            )
            .select("line")
            .distinct()
        )
        flagged = members_to_pair.join(
            prefix_candidates.withColumn("is_hopeful", F.lit(True)), "line", "left"
        )
        members_to_pair = workspace.table(
            flagged.filter(~is_oversized | F.col("is_hopeful")).hint("rebalance")
        )

    others = members_to_pair.selectExpr(
        "bucket",
        "line other",
        "leader other_leader",
        "size other_size",
        "bitmap other_bitmap",
    )
    return (
        tiled_join(members_to_pair.filter("leader <> largest"), others, ["bucket"])
        .filter("other_leader = largest OR leader < other_leader")
        .filter(_passes_bitmap_filter(matching))
    )


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-cluster ``bucket`` with its ``largest`` cluster's leader and the ``n_rivals`` lines outside it."""
    cluster_sizes = members.groupBy("bucket", "leader").count()
    largest = F.max_by("leader", F.col("count") + F.col("leader") / 2.0**65).alias(
        "largest"
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        largest, (F.sum("count") - F.max("count")).alias("n_rivals")
    )
    return bucket_stats.filter("n_rivals > 0")


def _bucket_by_rare_shingles(
    workspace: Workspace, lines: DataFrame, matching: LineMatching
) -> DataFrame:
    """Assign each line to a ``bucket`` per rare shingle it shares with another line (prefix filter; Xiao et al., 2008).

    Similar lines overlap enough that their rarest common shingle falls in the prefix of both, and in an even shorter
    prefix of the shorter line. Shingles that occur in exactly the same lines, as in a template, share one bucket.
    """
    threshold = threshold_to_fraction(matching.threshold)
    size = F.col("size")
    distinct_shingles = F.array_distinct(matching.shingles(F.col("content"))).alias(
        "set"
    )
    shingle_sets = workspace.table(
        lines.select("line", "leader", "size", distinct_shingles)
    )
    shingles = shingle_sets.select(
        "line", "leader", "size", F.explode_outer("set").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_lines"), F.bit_xor("line").alias("bucket")
    )
    buckets = workspace.table(
        shingle_stats.filter("n_lines > 1")
        .groupBy("bucket", "n_lines")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("n_shingles"))
    )
    hot = HotKeys.from_counts(
        buckets.selectExpr("shingle AS hot_key", "n_lines AS n_rows")
    )

    # Upper bound on the overlap of two lines whose rarest common shingle is in this bucket.
    max_overlap = F.sum("n_shingles").over(
        Window.partitionBy("line").orderBy(F.desc("n_lines"), "bucket")
    )
    members = workspace.table(
        salted_join(shingles, buckets, "shingle", hot=hot)
        .withColumn("n_common", max_overlap)
        .filter(
            meets_jaccard_threshold(
                threshold, F.col("n_common"), size + F.col("n_common")
            )
        )
        .withColumn(
            "is_rarest", meets_jaccard_threshold(threshold, F.col("n_common"), 2 * size)
        )
    )
    min_sizes = (
        members.filter("is_rarest")
        .groupBy("shingle")
        .agg(F.min("size").alias("shortest"))
    )
    could_match = meets_jaccard_threshold(
        threshold, F.col("n_common"), size + F.col("shortest")
    )
    candidates = salted_join(members, min_sizes, "shingle", hot=hot).filter(could_match)
    return workspace.table(candidates.select("bucket", "line", "leader"))


def _compute_bitmaps(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return each line's ``size`` in distinct shingles and an XOR ``bitmap`` of those shingles (Sandes et al., 2020)."""
    # Build the set in a separate column so it uses codegen; inside the explode it would be interpreted.
    shingle_bits = (
        lines.select(
            "line",
            F.array_distinct(matching.shingles(F.col("content"))).alias("shingles"),
        )
        .select("line", F.explode_outer("shingles").alias("shingle"))
        .selectExpr(
            "line",
            f"(shingle >>> 6) & {_BITMAP_WORDS - 1} AS word",
            "shiftleft(1L, int(shingle & 63)) flip",
        )
    )
    words = (
        F.expr(f"coalesce(bit_xor(flip) FILTER (WHERE word = {word}), 0L)")
        for word in range(_BITMAP_WORDS)
    )
    return shingle_bits.groupBy("line").agg(
        F.count("*").alias("size"), F.array(*words).alias("bitmap")
    )
