"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Each line is tokenized into lowercase words: runs of Unicode letters, marks and digits. Its 120-bit SimHash
(Charikar, 2002) is the bitwise majority vote of its distinct word hashes, and is split into blocks. Lines that
share a block are candidate pairs. Changing one word often changes every block, so lines that share one of their
rarest word n-grams are also candidates, which ensures no similar pair is missed. Candidates are connected if their
word-level edit similarity meets a threshold. Exact duplicate lines are identified by a 64-bit hash. Within a
candidate pair, words are compared by a 20-bit hash.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.edit_candidates import (
    NgramFilter,
    unmatched_words_lower_bound,
    with_words,
    build_word_bitmaps,
)
from moodwire.llm.frames import (
    Checkpoints,
    document_key,
    store,
    pack_row,
    with_group_aggregates,
    unpack_row_with_results,
)
from moodwire.llm.grouping import connect_buckets

WORD = r"[\p{L}\p{M}\p{N}]+"
# Equivalent to WORD for ASCII lines. Listing each separator lets Java use a lookup table, which is much faster.
_ASCII_WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_PLACE = ("doc_id", "text_hash", "line")
_HALVES = ("low", "high")
# Each sum packs the vote counts for six hash bits into 10-bit lanes. To prevent lane overflow, a line gets
# one SimHash per 1,000 distinct words.
_LANES, _LANE_BITS, _VOTERS_PER_PART = 6, 10, 1000
_LANE_MASK = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
# Updating the aggregates costs far more than computing a vote, so batch several words into each row.
_VOTERS_PER_ROW = 5
# Binary search for the length of the common prefix (`left`) or suffix (`right`) of `a` and `b`.
_COMMON_END = """
    aggregate(sequence(int(log2(length(a) + 1)), 0), 0, (same, bit) -> if(
        {end}(a, same + shiftleft(1, bit)) = {end}(b, same + shiftleft(1, bit)), same + shiftleft(1, bit), same
    ))
"""


def remove_repeated_lines(
    documents: DataFrame, min_similarity: float = 0.8, n_blocks: int = 4
) -> DataFrame:
    """Keep only the first line, by `doc_id` and position, in each connected component of similar lines.

    Similarity is `1 - word-level edit distance / word count of the longer line`. Every row is returned with
    updated `text`, plus `n_lines` and `n_removed`, which overwrite any existing columns with those names.
    All similar pairs are found regardless of `n_blocks`. Reduce it when the number of distinct lines exceeds
    `2 ** (120 / n_blocks)` (about a billion for four blocks), or block collisions will pair up unrelated lines.

    Text is split on line feeds. Lines with no words are always kept. Null text stays null and has zero
    lines. Null ids sort first. Rows with the same id and text are treated as one document and get the same
    result. Line length is unlimited; comparison is quadratic only in the span where two candidates
    differ.
    """
    return unpack_row_with_results(
        _drop_duplicate_lines(documents, min_similarity, n_blocks),
        "text",
        "n_lines",
        "n_removed",
    )


def deduplicate_text(
    documents: DataFrame, min_similarity: float = 0.8, n_blocks: int = 4
) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, but update only `text` and drop documents that lose all their words."""
    cleaned = _drop_duplicate_lines(documents, min_similarity, n_blocks)
    return unpack_row_with_results(
        cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD)), "text"
    )


def find_repeated_lines(
    documents: DataFrame, min_similarity: float = 0.8, n_blocks: int = 4
) -> DataFrame:
    """Return the location (`doc_id`, `text_hash`, zero-based `line`) of all but the first line in each component."""
    if not (0 < min_similarity <= 1 and n_blocks >= 1):
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and blocks at least 1"
        )
    grams = NgramFilter(min_similarity)
    checkpoints = Checkpoints(documents.sparkSession)
    lines = checkpoints.save(_tokenize_lines(documents))
    nodes = grams.without_loners(lines)
    distinct_lines = with_words(
        nodes.filter("may_resemble").drop("may_resemble"), lines
    )
    lines = checkpoints.save(lines.select("node", *_PLACE))

    members = store(
        _merged(
            _assign_buckets(distinct_lines, grams, n_blocks),
            build_word_bitmaps(distinct_lines),
        ),
        narrow=True,
    )
    candidate_lines = distinct_lines.join(
        members.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
    )
    near_duplicates = connect_buckets(
        members,
        store(
            candidate_lines.select(
                "node", encode_words_as_chars(F.col("words")).alias("content")
            ),
            narrow=True,
        ),
        partial(_plausible, grams=grams, min_similarity=min_similarity),
        partial(within_edit_similarity, min_similarity=min_similarity),
    )

    self_loops = (
        near_duplicates.select("root")
        .union(nodes.filter("copies > 1").select("node"))
        .select("root", "root")
    )
    components = store(
        near_duplicates.union(self_loops)
        .groupBy("node")
        .agg(F.min("root").alias("root")),
        narrow=True,
    )
    clustered_lines = lines.join(components.hint("shuffle_hash"), "node")
    locations = clustered_lines.select("root", F.struct(*_PLACE).alias("place"))
    with_first = with_group_aggregates(
        locations, ["root"], {"first": F.min("place")}, "place"
    )
    return with_first.filter("place != first").select("place.*")


def compute_line_fingerprints(documents: DataFrame) -> DataFrame:
    """Return the location, `n_words`, hash (`node`) and SimHash (`low`, `high`) per `part` of each line with words."""
    lines = _tokenize_lines(documents).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return _compute_simhashes(lines, *_PLACE, "row").drop("row")


def encode_words_as_chars(words: Column) -> Column:
    """Hash each word to one character, so that string edit distance measures word-level edit distance."""
    code_points = F.transform(
        words,
        lambda word: F.lpad(F.hex(2**16 + F.pmod(F.hash(word), F.lit(2**20))), 8, "0"),
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def within_edit_similarity(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep rows where `a` and `b` meet the edit similarity threshold, skipping their common prefix and suffix."""
    max_edits = _max_edit_distance(F.length("a"), F.length("b"), min_similarity)
    trimmed = pairs.select(pack_row(), "a", "b", max_edits.alias("allowed"))
    for end, other_end in (("left", "right"), ("right", "left")):
        # Wrap the binary search in explode so that Spark doesn't re-evaluate it at every reference.
        trimmed = trimmed.withColumn(
            "same", F.explode(F.array(F.expr(_COMMON_END.format(end=end))))
        )
        trimmed = trimmed.withColumns(
            {
                side: F.expr(f"{other_end}({side}, length({side}) - same)")
                for side in "ab"
            }
        )
    return trimmed.filter("levenshtein(a, b, allowed) >= 0").select("row.*")


def _tokenize_lines(documents: DataFrame) -> DataFrame:
    """Return the location, hashed `words`, `n_words` and line hash (`node`) of each line that contains words."""
    keyed = documents.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    lines = keyed.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    hashes = F.transform(_split_words(F.col("content")), lambda word: F.xxhash64(word))
    # Use explode_outer, or Spark would check for words before the explode and evaluate the regex twice.
    tokenized = lines.select(
        *_PLACE, F.explode_outer(F.array(hashes)).alias("words")
    ).filter("size(words) > 0")
    return tokenized.selectExpr(
        "*", "xxhash64(words) AS node", "size(words) AS n_words"
    )


def _compute_simhashes(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute line SimHashes. The grouping `keys` must separate duplicate lines, or their votes could overflow a lane."""
    word_sets = lines.selectExpr(
        *keys, "node", "n_words", "array_distinct(words) AS words"
    )
    offsets = range(_VOTERS_PER_ROW)
    hashed = (
        word_sets.selectExpr(
            "*", f"explode(sequence(0, size(words) - 1, {_VOTERS_PER_ROW})) AS start"
        )
        .withColumn("voters", F.expr(f"least(size(words) - start, {_VOTERS_PER_ROW})"))
        .withColumns(
            {
                f"low{n}": F.expr(f"if({n} < voters, get(words, start + {n}), 0L)")
                for n in offsets
            }
        )
        .withColumns(
            {
                f"high{n}": F.expr(f"if({n} < voters, xxhash64(low{n}), 0L)")
                for n in offsets
            }
        )
    )
    vote_sums = [
        F.expr(
            f"sum({' + '.join(f'(shiftright({half}{n}, {bit}) & {_LANE_MASK})' for n in offsets)}) AS {half}_{bit}"
        )
        for half in _HALVES
        for bit in range(_LANE_BITS)
    ]
    part = F.expr(f"start DIV {_VOTERS_PER_PART} AS part")
    bit_counts = hashed.groupBy(*keys, "node", "n_words", part).agg(
        F.sum("voters").alias("voters"), *vote_sums
    )
    # Bias each lane so that its top bit is set if and only if more than half of the word hashes have the counted bit set.
    with_bias = bit_counts.withColumn(
        "head_start",
        F.expr(f"({2 ** (_LANE_BITS - 1) - 1} - voters DIV 2) * {_LANE_MASK}"),
    )
    return with_bias.select(
        *keys, "part", "node", "n_words", *map(_majority_vote_bits, _HALVES)
    )


def _assign_buckets(
    distinct_lines: DataFrame, grams: NgramFilter, n_blocks: int
) -> DataFrame:
    """Assign each `node` to a `bucket` for each of its SimHash blocks and each of its rarest n-grams."""
    by_block = _compute_simhashes(distinct_lines, "copies").withColumn(
        "bucket", F.explode(_block_keys(n_blocks))
    )
    block_members = by_block.withColumn("shareable", grams.n_grams(F.col("n_words")))
    ngram_members = grams.rare_gram_members(distinct_lines, "copies")
    return store(ngram_members.union(block_members.select(ngram_members.columns)))


def _merged(assignments: DataFrame, word_bitmaps: DataFrame) -> DataFrame:
    """Return the members of shared buckets with their `traits`, merging buckets with the same min and max node.

    Near-duplicates share most buckets and would otherwise be paired in each. Merging never loses a candidate pair.
    The most frequent line gets the lowest `rank`, because its variants are closer to it than to each other.
    """
    node_bounds = {"lowest": F.min("node"), "highest": F.max("node")}
    shared = with_group_aggregates(
        assignments, ["bucket"], node_bounds, "node", having="lowest < highest"
    )
    merged = shared.withColumn("bucket", F.xxhash64(*node_bounds)).groupBy(
        "bucket", "node", "n_words", "copies"
    )
    members = merged.agg(F.max("shareable").alias("shareable")).join(
        word_bitmaps.hint("shuffle_hash"), "node"
    )
    return members.selectExpr(
        "bucket", "node", "struct(n_words, shareable, bag) AS traits", "-copies AS rank"
    )


def _plausible(
    a: Column, b: Column, grams: NgramFilter, min_similarity: float
) -> Column:
    max_edits = _max_edit_distance(a["n_words"], b["n_words"], min_similarity)
    max_length = F.greatest(a["n_words"], b["n_words"])
    has_enough_ngrams = F.least(a["shareable"], b["shareable"]) >= grams.n_grams(
        max_length, max_edits
    )
    max_matched = F.least(
        *(
            left["n_words"] - unmatched_words_lower_bound(left["bag"], right["bag"])
            for left, right in ((a, b), (b, a))
        )
    )
    return has_enough_ngrams & (max_length - max_matched <= max_edits)


def _max_edit_distance(size_a: Column, size_b: Column, min_similarity: float) -> Column:
    return F.floor(F.greatest(size_a, size_b) * (1 - min_similarity) + 1e-6).cast("int")


def _split_words(line: Column) -> Column:
    ascii_words, unicode_words = (
        F.regexp_extract_all(F.lower(line), F.lit(pattern), 0)
        for pattern in (_ASCII_WORD, WORD)
    )
    return F.when(F.octet_length(line) == F.length(line), ascii_words).otherwise(
        unicode_words
    )


def _majority_vote_bits(half: str) -> Column:
    majority_bits = (
        f"shiftright({half}_{bit} + head_start, {_LANE_BITS - 1}) & {_LANE_MASK}"
        for bit in range(_LANE_BITS)
    )
    return F.expr(
        " | ".join(
            f"shiftleft({lanes}, {bit})" for bit, lanes in enumerate(majority_bits)
        )
    ).alias(half)


def _block_keys(n_blocks: int) -> Column:
    """Return one bucket key per SimHash block. The bits of both halves are assigned to blocks round-robin."""
    masks = [
        sum(1 << bit for bit in range(block, _LANES * _LANE_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return F.array(
        *(F.expr(f"xxhash64({mask}L, low & {mask}L, high & {mask}L)") for mask in masks)
    )


def _collect_by_document(locations: DataFrame, value: Column) -> DataFrame:
    key = F.struct("doc_id", "text_hash").alias("key")
    return (
        locations.groupBy(key)
        .agg(F.collect_set(value).alias("chosen"))
        .hint("shuffle_hash")
    )


def _drop_duplicate_lines(
    documents: DataFrame, min_similarity: float, n_blocks: int
) -> DataFrame:
    duplicates = _collect_by_document(
        find_repeated_lines(documents, min_similarity, n_blocks), F.col("line")
    )
    joined = documents.select(pack_row(), document_key().alias("key")).join(
        duplicates, "key", "left"
    )
    with_lines = joined.select(
        "row", "chosen", F.split("row.text", "\n").alias("lines")
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), chosen), line -> lines[line])"
    )
    return with_lines.select(
        "row",
        F.when(F.isnull("chosen"), F.col("row.text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("chosen"), F.lit(0)).cast("long").alias("n_removed"),
    )
