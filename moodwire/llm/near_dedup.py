"""Near-duplicate document detection with b-bit MinHash.

Documents with identical shingle sets are deduplicated first, then LSH banding assigns the distinct sets to
buckets. Candidate pairs within a bucket are filtered by the similarity estimated from their b-bit signatures,
then verified against their full shingle sets.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.frames import document_key, store, pack_row, with_group_aggregates
from moodwire.llm.grouping import connect_buckets, filter_shared_buckets
from moodwire.llm.minhash import MinHasher

# Prune pairs estimated this many standard deviations below the threshold (false negative rate of about 1e-7).
_ESTIMATE_DEVIATIONS = 6


class MinHashDedup:
    """Matches documents whose `shingle_size`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Uses enough bands of `rows_per_band` MinHash values to miss a pair at the threshold with probability at most
    `miss_rate`. Signatures keep the low `bits` bits of each value. Members of buckets larger than
    `max_bucket_size` are rebucketed by their rarest shingles, which is exact and loses no matches.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_size: int = 5,
        bits: int = 2,
        rows_per_band: int = 6,
        miss_rate: float = 1e-6,
        max_bucket_size: int = 8,
    ):
        if not 0 < threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")
        num_bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(threshold**rows_per_band))
        )
        self.hasher = MinHasher(shingle_size, num_bands, rows_per_band, bits)
        self.threshold = threshold
        self.crowd = max_bucket_size
        # Use an integer ratio so that rounding error cannot drop a pair exactly at the threshold.
        self._least, self._out_of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

        `component_id` is the smallest id in the connected component, and `kept` flags the document with that id.

        A text shorter than the shingle size forms one shingle. Null texts, texts without words and rows with a null
        id match nothing and are always `kept`; a null id gives a null `component_id`. Duplicate rows get the same
        result. Texts may have any length, and other columns are ignored.
        """
        columns = (
            "key.doc_id",
            "size AS n_shingles",
            "root.doc_id AS component_id",
            "key = root AS kept",
        )
        return self._label(documents).selectExpr(*columns)

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Return the original row with the smallest id in each component, deduplicated on id and text."""
        root_keys = self._label(documents).filter("key = root").select("key")
        keyed_docs = documents.select(pack_row(), document_key().alias("key"))
        return (
            keyed_docs.join(root_keys, "key", "left_semi")
            .dropDuplicates(["key"])
            .select("row.*")
        )

    def _label(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(document_key().alias("key"), "text")
        sketch_structs = texts.select(
            "key", self.hasher.sketch(F.col("text")).alias("sketch")
        )
        sketches = store(sketch_structs.select("key", "sketch.*"))
        is_eligible = F.expr("size > 0 AND key.doc_id IS NOT NULL")
        doc_nodes = store(
            with_group_aggregates(
                sketches.filter(is_eligible), ["digest"], {"node": F.min("key")}, "key"
            )
        )
        components = self._connect(doc_nodes.filter("key = node"), texts)
        labelled = doc_nodes.join(components, "node", "left").select(
            "key", "size", F.coalesce("root", "node").alias("root")
        )
        return labelled.union(
            sketches.filter(~is_eligible).select("key", "size", "key")
        )

    def _connect(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        band_buckets = filter_shared_buckets(
            nodes.select("node", F.explode("buckets").alias("bucket"))
        )
        in_oversized_bucket = F.max("bucket_size") > self.crowd
        node_buckets = band_buckets.groupBy("node").agg(
            F.collect_list("bucket").alias("buckets"),
            in_oversized_bucket.alias("crowded"),
        )
        with_signature = node_buckets.join(
            nodes.select("node", "size", "signature"), "node"
        )
        with_text = with_signature.join(
            texts.withColumnRenamed("key", "node"), "node"
        ).dropDuplicates(["node"])
        candidates = store(
            with_text.withColumn("content", self.hasher.shingles(F.col("text"))).drop(
                "text"
            )
        )

        members = self._band_members(candidates).unionByName(
            self._rare_shingle_members(candidates)
        )
        member_signatures = members.join(candidates.select("node", "signature"), "node")
        columns = (
            "bucket",
            "node",
            "struct(size, shareable, signature) AS traits",
            "size - shareable AS rank",
        )
        members = store(member_signatures.selectExpr(*columns), narrow=True)
        shingle_sets = candidates.select("node", "content")
        return connect_buckets(members, shingle_sets, self._plausible, self._confirm)

    def _band_members(self, candidates: DataFrame) -> DataFrame:
        """Return the members of LSH buckets in which at least one member belongs to no oversized bucket.

        These buckets are necessarily small, since that member belongs to them.
        """
        members = candidates.select(
            "node", "size", "crowded", F.explode("buckets").alias("bucket")
        )
        uncovered = with_group_aggregates(
            members,
            ["bucket"],
            {"covered": F.min("crowded")},
            "node",
            having="NOT covered",
        )
        return uncovered.select(
            "bucket", "node", "size", F.col("size").alias("shareable")
        )

    def _rare_shingle_members(self, candidates: DataFrame) -> DataFrame:
        """Rebucket members of oversized buckets by prefix filtering (Xiao et al., 2008), preserving every match.

        With shingles sorted rarest first, the overlap of two sets is bounded by the number either has from their
        first shared shingle onward (`shareable`). A set is therefore indexed under a shingle only if that bound
        allows a match with the smallest set in the shingle's bucket.
        """
        shingles = candidates.filter("crowded").select(
            "node", "size", F.explode("content").alias("bucket")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("bucket_size"), "bucket"
        )
        ranked = filter_shared_buckets(shingles).withColumn(
            "shareable", F.row_number().over(frequency_window).cast("long")
        )
        prefixes = ranked.filter(
            f"{self._out_of} * shareable >= {self._least} * size"
        ).drop("bucket_size")
        with_min_size = with_group_aggregates(
            store(prefixes, narrow=True),
            ["bucket"],
            {"smallest": F.min("size")},
            "node",
        )
        return with_min_size.filter(
            self._reaches(F.col("shareable"), F.col("size"), F.col("smallest"))
        ).drop("smallest")

    def _reaches(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (self._out_of + self._least) * overlap.cast("long") >= self._least * (
            size_a.cast("long") + size_b
        )

    def _plausible(self, a: Column, b: Column) -> Column:
        min_estimate = self.threshold - _ESTIMATE_DEVIATIONS * self.hasher.deviation(
            self.threshold
        )
        can_meet_threshold = self._reaches(
            F.least(a["shareable"], b["shareable"]), a["size"], b["size"]
        )
        return can_meet_threshold & (
            self.hasher.estimate(a["signature"], b["signature"]) >= min_estimate
        )

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            self._reaches(F.size(F.array_intersect("a", "b")), F.size("a"), F.size("b"))
        )
