"""Near-duplicate documents by ProbMinHash over weighted word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.llm.text import NOT_ALPHANUMERIC, combine, mix, shingle_hashes, slices, with_text_columns, word_hashes
from glucoscope.operators.clustering import connected_components
from glucoscope.runtime import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 40, 8
REGISTERS = BANDS * BAND_ROWS
#: Of 128 one-bit samples, a pair at the similarity limit differs in 12.8 on average, with a deviation of 3.4.
SKETCH_BITS, MOST_DIFFERENT = 128, 30
#: Of all registers, cut to four bits each, it differs in 60, with a deviation of 7.
MOST_REGISTERS_DIFFERENT = 88
ROW_BITS = 10
#: Ids of documents to compare are broadcast up to this number (16 MB), and joined by a shuffle beyond it.
BROADCAST_IDS = 2_000_000


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, weight) of the distinct shingles of at most 1,024 texts, by row; the weight is the number of times."""
    words, first = word_hashes(texts, NOT_ALPHANUMERIC)
    hashes, rows = shingle_hashes(words, first, SHINGLE_WORDS)
    keys = rows.astype(np.uint64) << np.uint64(64 - ROW_BITS) | hashes >> np.uint64(ROW_BITS)
    keys, weights = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(64 - ROW_BITS)).astype(np.int64), keys << np.uint64(ROW_BITS), weights.astype(float)


def prob_minhash(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """A signature of ``REGISTERS`` shingles for each row; two rows agree in a register with their probability Jaccard.

    Each shingle sends arrivals to random registers at a rate equal to its weight, and a register keeps the
    shingle that arrives first. A shingle stops once its next arrival is later than all first ones of its row.
    """
    first = np.full(count * REGISTERS, np.inf)
    winner = np.zeros(count * REGISTERS, np.uint64)
    time, drawn = np.zeros(len(rows)), 0
    while len(rows):
        ahead = 1 if not drawn else int(np.clip(8192 // len(rows), 1, 64))
        turns = np.arange(drawn, drawn + ahead, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        draws = mix(shingles[:, None] + turns)
        arrivals = time[:, None] - np.log(((draws >> np.uint64(11)) + 0.5) * 2.0**-53).cumsum(1) / weights[:, None]
        slots = rows[:, None] * REGISTERS + (mix(draws) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, slots.ravel(), arrivals.ravel())
        won = first[slots] == arrivals
        winner[slots[won]] = np.broadcast_to(shingles[:, None], won.shape)[won]
        time, drawn = arrivals[:, -1], drawn + ahead
        going = time < first.reshape(count, REGISTERS).max(1)[rows]
        rows, shingles, weights, time = rows[going], shingles[going], weights[going], time[going]
    return winner.reshape(count, REGISTERS)


def _fingerprints(texts: pa.Array) -> list:
    """Content key and one-bit sketch (two parts each), four-bit registers and band hashes; null for texts without words."""
    rows, shingles, weights = weighted_shingles(texts)
    there, starts = np.unique(rows, return_index=True)
    out = [np.zeros(len(texts), np.uint64) for _ in range(4)]
    bands = np.zeros((len(texts), BANDS), np.uint64)
    registers = np.zeros((len(texts), REGISTERS // 16), np.uint64)
    if len(there):
        for i in (0, 1):
            out[i][there] = np.add.reduceat(mix(shingles + np.uint64(i + 1)) * weights.astype(np.uint64), starts)
        signature = prob_minhash(np.repeat(np.arange(len(there)), np.diff(np.append(starts, len(rows)))), shingles, weights, len(there))
        for band in range(BANDS):
            columns = signature[:, band * BAND_ROWS : (band + 1) * BAND_ROWS]
            bands[there, band] = combine(*columns.T, np.full(len(there), band, np.uint64))
        bits = (mix(signature[:, :SKETCH_BITS]) & np.uint64(1)).astype(np.uint8)
        packed = np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
        out[2][there], out[3][there] = packed[:, 0], packed[:, 1]
        fours = (mix(signature) >> np.uint64(60)).reshape(len(there), -1, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
        registers[there] = np.bitwise_or.reduce(fours, axis=2)
    empty = np.ones(len(texts), bool)
    empty[there] = False
    longs = [pa.array(x.view(np.int64), mask=empty) for x in out]
    for table in (registers, bands):
        offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * table.shape[1])
        longs.append(pa.ListArray.from_arrays(offsets, pa.array(table.view(np.int64).ravel())))
    return longs


def probability_jaccard(a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray) -> float:
    """Exact probability Jaccard of two sorted weighted sets; with equal weights, the Jaccard index."""
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    ratios, counts = np.unique(a_weights[in_a] / b_weights[in_b], return_counts=True)
    only_a, only_b = a_weights.sum() - a_weights[in_a].sum(), b_weights.sum() - b_weights[in_b].sum()
    total = 0.0
    for ratio, _count in zip(ratios, counts):
        same = a_weights[in_a] / b_weights[in_b] == ratio
        reach = only_a + ratio * only_b + np.maximum(a_weights[in_a], ratio * b_weights[in_b]).sum()
        total += a_weights[in_a][same].sum() / reach
    return float(total)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of distinct document ids, as a table of its own."""
    ids = cut_lineage(ids)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return cut_lineage(texts.join(ids, "doc_id", "left_semi"))


def _shingle_sets(texts: pa.Array) -> list:
    """The distinct shingles of each text, and their total weight."""
    rows, shingles, weights = weighted_shingles(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.view(np.int64)))
    return [sets, np.bincount(rows, weights, len(texts))]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(src, dst)`` of the pairs whose texts have at least the wanted probability Jaccard."""
    texts = _texts_of(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), texts)
    both = pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("a")), "src").join(
        texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("b")), "dst"
    )

    def verify(batches):
        for batch in batches:
            for part in slices(batch, "a", 1 << 20, 256):
                sides = []
                for name in ("a", "b"):
                    rows, shingles, weights = weighted_shingles(part.column(name))
                    ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
                    sides.append([(shingles[i:j], weights[i:j]) for i, j in zip(ends[:-1], ends[1:])])
                near = pa.array([probability_jaccard(*x, *y) >= SIMILARITY for x, y in zip(*sides)], pa.bool_())
                yield part.select(["src", "dst"]).filter(near)

    return both.select("src", "dst", "a", "b").mapInArrow(verify, "src long, dst long")


def _alike(left: str, right: str) -> Column:
    """Whether two one-bit sketches differ in few enough bits for a pair at the similarity limit."""
    return F.expr(
        f"bit_count({left}.sketch1 ^ {right}.sketch1) + bit_count({left}.sketch2 ^ {right}.sketch2) <= {MOST_DIFFERENT}"
    )


def _registers_alike(left: str, right: str) -> Column:
    """Whether two signatures, at four bits a register, differ in few enough registers."""
    low_bits = int("1" * 16, 16)
    words = [f"({left}.registers[{i}] ^ {right}.registers[{i}])" for i in range(REGISTERS // 16)]
    each = [
        f"bit_count(({x} | shiftrightunsigned({x}, 1) | shiftrightunsigned({x}, 2) | shiftrightunsigned({x}, 3)) & {low_bits}L)"
        for x in words
    ]
    return F.expr(f"{' + '.join(each)} <= {MOST_REGISTERS_DIFFERENT}")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Members of each band's buckets that hold more than one text, beside the bucket's head, its smallest id."""
    members = nodes.select("node", "sketch1", "sketch2", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    sketches = nodes.select(
        F.col("node").alias("head"), F.col("sketch1").alias("head_sketch1"), F.col("sketch2").alias("head_sketch2")
    )
    return cut_lineage(members.join(cut_lineage(heads.select("band", "head")).join(sketches, "head"), "band"))


def _classes(links: DataFrame) -> DataFrame:
    """``(node, label)`` of all linked texts."""
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)


def _grouped(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of shared buckets other than the head, with their class so far and the head's."""
    labels = classes.select(F.col("node").alias("head"), F.col("label").alias("head_label"))
    return cut_lineage(
        shared.join(classes, "node", "left").join(labels, "head", "left")
        .withColumns({"label": F.coalesce("label", "node"), "head_label": F.coalesce("head_label", "head")})
        .filter("node <> head").select("band", "node", "label", "head_label", "sketch1", "sketch2")
    )


def _may_link() -> Column:
    """Members x and y of one bucket that are in different classes and alike by the short sketch."""
    return F.expr("x.band = y.band AND x.label <> y.label") & _alike("x", "y")


def _pairs(joined: DataFrame) -> DataFrame:
    """Distinct pairs of the nodes x and y, as a table."""
    both = joined.select(F.least("x.node", "y.node").alias("src"), F.greatest("x.node", "y.node").alias("dst"))
    return cut_lineage(both.distinct())


def _still_apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``(src, dst)`` pairs whose texts are in different classes so far."""
    of = lambda side: classes.select(F.col("node").alias(side), F.col("label").alias(f"{side}_class"))
    joined = pairs.join(of("src"), "src", "left").join(of("dst"), "dst", "left")
    return joined.filter(F.coalesce("src_class", "src") != F.coalesce("dst_class", "dst")).select("src", "dst")


def _pairs_with_last(grouped: DataFrame) -> DataFrame:
    """Pairs of a bucket's largest id with members of other classes; they join most of what the head missed."""
    last = grouped.groupBy("band").agg(F.max("node").alias("node")).join(grouped, ["band", "node"])
    return _pairs(grouped.alias("x").join(last.alias("y"), _may_link()))


def _unlinked_pairs(grouped: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs in a common bucket, neither of them its head, that may be similar and are in different classes so far.

    Members that nobody in their buckets resembles by the short sketch drop out first. The others are
    compared by all registers, each pair in the first band that it shares, and then by their shingles. If
    shares a and b of the two weights lie in shingles that the other text lacks, the probability Jaccard is
    at most (1 - a)(1 - b) / (1 - ab), so pairs just below the limit never leave the join.
    """
    apart = cut_lineage(grouped.filter("label <> head_label").alias("x").join(grouped.alias("y"), _may_link(), "left_semi"))
    others = cut_lineage(grouped.alias("x").join(apart.alias("y"), _may_link(), "left_semi"))
    ids = apart.select("node").union(others.select("node")).distinct()
    sets = with_text_columns(
        _texts_of(ids.withColumnRenamed("node", "doc_id"), texts), "text", "shingles array<long>, weight double",
        _shingle_sets, drop_text=True,
    ).withColumnRenamed("doc_id", "node")
    whole = cut_lineage(nodes.select("node", "registers", "bands").join(sets, "node"))
    left, right = (side.select("band", "node", "label").join(whole, "node") for side in (apart, others))
    once = F.expr("array_intersect(x.bands, y.bands)[0] = x.band")
    missing = [f"((size({s}.shingles) - size(array_intersect(x.shingles, y.shingles))) / {s}.weight)" for s in ("x", "y")]
    possible = F.expr("(1 - {0}) * (1 - {1}) >= {2} * (1 - {0} * {1}) - 1e-9".format(*missing, SIMILARITY))
    same = F.expr("x.band = y.band AND x.label <> y.label") & _registers_alike("x", "y") & once & possible
    return _pairs(left.alias("x").join(right.alias("y"), same))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)``: documents linked by chains of pairs whose probability Jaccard is 0.8 or more.

    Shingles are five words, weighted by how often they occur; a shorter text is one shingle. The class id
    is the smallest document id of the class. A null text or one without words is a class of its own.

    Equal texts are folded into one representative first. Each text is then compared with one bucket head,
    the smallest that it resembles by its sketch; then with the heads that are not in its class yet; and only
    members still apart from their head are compared with all the others. So a large group of copies costs
    one comparison each, while no link between groups is missed.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = cut_lineage(with_text_columns(
        source, "text", "key1 long, key2 long, sketch1 long, sketch2 long, registers array<long>, bands array<long>",
        _fingerprints, drop_text=True, slice_bytes=1 << 21,
    ))
    folded = cut_lineage(
        prints.filter(F.col("key1").isNotNull()).groupBy("key1", "key2").agg(F.min("doc_id").alias("node"))
    )
    nodes = prints.join(folded.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "node")
    shared = _shared_buckets(nodes)
    heads = F.struct(F.col("head_sketch1").alias("sketch1"), F.col("head_sketch2").alias("sketch2"))
    own = F.struct("sketch1", "sketch2")
    first = shared.filter("node <> head").withColumns({"h": heads, "m": own}).filter(_alike("h", "m"))
    heads = cut_lineage(first.select(F.col("head").alias("src"), F.col("node").alias("dst")).distinct())
    nearest = cut_lineage(heads.groupBy("dst").agg(F.min("src").alias("src")).select("src", "dst"))
    links = cut_lineage(_links(nearest, source))
    classes = _classes(links)
    for find in (
        lambda: cut_lineage(_still_apart(heads.subtract(nearest), classes)),
        lambda: _pairs_with_last(_grouped(shared, classes)),
        lambda: _unlinked_pairs(_grouped(shared, classes), nodes, source),
    ):
        pairs = find()
        if not pairs.isEmpty():
            links = cut_lineage(links.union(_links(pairs, source)))
            classes = _classes(links)
    of_text = folded.join(classes, "node", "left").select("key1", "key2", F.coalesce("label", "node").alias("class_id"))
    return prints.select("doc_id", "key1", "key2").join(of_text, ["key1", "key2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
