"""Benchmark items quoted in documents.

Each item is compared with document windows of its own size. Windows are taken
where a document has one of the item's rarest shingles: an item and a window as
similar as asked for cannot miss all of these. SimHash fingerprints of windows
and items meet through blocks of bits, of which one at least is equal whenever
fewer bits differ than there are blocks. The word shingles themselves decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
SHINGLE_WORDS = 5
# Fingerprints of BLOCKS blocks of WIDTH bits find all pairs that differ in fewer than BLOCKS bits, and
# more than 99 in 100 of those that differ in about 18, as texts do that are just similar enough.
BLOCKS, WIDTH = 16, 8
# Anchor shingles (16 bytes each) up to this number go to every task; more are joined by a shuffle.
BROADCAST_ANCHORS = 2_000_000


def words(text: Column | str) -> Column:
    """Lower-case words; white space and ASCII punctuation separate them."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def shingle_hashes(array: Column) -> Column:
    """Hash of every run of five words, in order; an empty array for shorter texts."""
    last = F.size(array) - SHINGLE_WORDS
    hashed = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.xxhash64(*[F.get(array, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(last >= 0, hashed).otherwise(F.array().cast("array<long>"))


def fingerprint_blocks(array: Column) -> Column:
    """SimHash of the words, as an array of (block number, bits)."""
    def hashes(seed: int) -> Column:
        return F.transform(array, lambda w: F.xxhash64(w, F.lit(seed)))

    def bit(hashes: Column, b: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.expr("1L").bitwiseAND(F.call_function("shiftright", h, b)) == 1))
        return F.when(ones * 2 > F.size(hashes), 1).otherwise(0)

    def blocks(hashes: Column, part: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda block: F.struct(
            (part * each + block).alias("block"),
            F.aggregate(F.sequence(F.lit(0), F.lit(WIDTH - 1)), F.lit(0), lambda bits, k: bits * 2 + bit(hashes, block * WIDTH + k)).alias("bits")))

    each = 64 // WIDTH
    return F.flatten(F.transform(F.array(*[hashes(seed) for seed in range(BLOCKS // each)]), blocks))


def shingle_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two shingle arrays, each shingle weighted by its count."""
    def count(array: Column, value: Column) -> Column:
        return F.size(F.filter(array, lambda x: x == value))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(count(a, x), count(b, x)))
    return F.try_divide(common.cast("double"), F.size(a) + F.size(b) - common)


def _anchors(items: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each item, so many that a similar window has one of them at least."""
    places = items.select("item", "size", F.posexplode("shingles").alias("place", "shingle"))
    items_with = places.groupBy("shingle").agg(F.count_distinct("item").alias("items_with"))
    ranked = (places.join(items_with, "shingle").groupBy("item", "size")
              .agg(F.sort_array(F.collect_list(F.struct("items_with", "shingle", "place"))).alias("all")))
    needed = F.floor(F.size("all") * F.lit(1 - similarity) + 1e-9).cast("int") + 1
    return ranked.select("item", "size", F.explode(F.slice("all", F.lit(1), needed)).alias("s")).select(
        "item", "size", F.col("s.place").alias("place"), F.col("s.shingle").alias("shingle"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                    text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, first_word, similarity): every item a document quotes, at its most similar place.

    Null texts count as empty. Items of fewer than five words are not searched
    for, since ordinary phrases equal them. Repeated items are reported under
    each of their ids; rows with a null id are left out.
    """
    items = (benchmark.filter(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), words(F.col(item_text)).alias("words"))
             .select("item", "words", F.size("words").alias("size"), shingle_hashes(F.col("words")).alias("shingles"))
             .filter("size(shingles) > 0").distinct())
    anchors = _anchors(items, similarity)
    if anchors.count() <= BROADCAST_ANCHORS:
        anchors = F.broadcast(anchors)
    texts = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), words(F.col(text)).alias("words"))
    hits = (texts.select("doc", "words", F.posexplode(shingle_hashes(F.col("words"))).alias("at", "shingle"))
            .join(anchors, "shingle")
            .select("doc", "size", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "words"))
    windows = (hits.select("doc", "size", "start", F.slice("words", F.col("start") + 1, F.col("size")).alias("words"))
               .groupBy("doc", "size", "start").agg(F.first("words").alias("words")))
    windows = windows.select("doc", "size", "start", shingle_hashes(F.col("words")).alias("shingles"),
                             F.explode(fingerprint_blocks(F.col("words"))).alias("key"))
    known = items.select("item", "size", F.col("shingles").alias("item_shingles"), F.explode(fingerprint_blocks(F.col("words"))).alias("key"))
    return (windows.join(known, ["size", "key"])
            .select("doc", "item", "start", shingle_similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
            .filter(F.col("similarity") >= similarity)
            .groupBy("doc", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), (-F.col("best")["col2"]).alias("first_word"), "best.similarity"))
