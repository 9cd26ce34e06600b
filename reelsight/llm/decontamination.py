"""Finding benchmark passages in documents, also where words were replaced.

A spaced seed is a fixed mask over a window of words: the hash covers only the
words the mask selects, so a window still matches when others were replaced.
Several masks together hit almost every passage with scattered substitutions.
Hits are then verified on the aligned words around them, so a shared seed alone
never marks a document.  The documents are scanned once, inside generated code;
only hits leave it, each with no more text than the passage it is verified on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.llm.sieve import sieved
from reelsight.session import checkpoint_root

# Selected word positions of each mask: five of up to eleven neighbouring words.  Wherever one word in four
# is replaced in a stretch of 12 to 20 words that keeps 12, at least one mask still fits between them.
MASKS = ((0, 1, 2, 4, 6), (0, 1, 2, 5, 7), (0, 1, 3, 9, 10), (0, 4, 5, 8, 10),
         (0, 5, 7, 9, 10))
WORD_BREAK = r"[^\p{L}\p{N}]+"
BROADCAST_ROWS = 1_000_000
SEED_BITS = 1 << 28
PASSAGE = 256


def words(text: Column) -> Column:
    """Lower-case words, runs of letters and digits, as 64-bit hashes."""
    found = F.filter(F.split(F.lower(text.cast("string")), WORD_BREAK), lambda word: word != "")
    return F.transform(found, lambda word: F.xxhash64(word))


def passages(benchmark: DataFrame) -> DataFrame:
    """Distinct passages: whole items, or half-overlapping stretches of those above ``PASSAGE`` words."""
    cut = benchmark.select("item_id", words(F.col("text")).alias("words")).withColumn("from", F.explode(F.sequence(
        F.lit(1), F.greatest(F.size("words") - PASSAGE // 2, F.lit(1)), F.lit(PASSAGE // 2))))
    return cut.groupBy(F.slice("words", F.col("from"), PASSAGE).alias("words")).agg(F.min("item_id").alias("item_id"))


def tokens(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words`` of the documents."""
    return docs.select("doc_id", words(F.col("text")).alias("words"))


def seeded(table: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per start position ``at`` and mask, with ``seed``, the hash of the selected ``words``."""
    span = max(map(max, masks)) + 1
    starts = table.where(F.size("words") >= span).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("words") - span)))
    seeds = [F.xxhash64(F.lit(i), *[F.get("words", F.col("at") + place) for place in mask])
             for i, mask in enumerate(masks)]
    return starts.withColumn("seed", F.explode(F.array(*seeds)))


def overlap(document: Column, passage: Column, min_matched: int) -> Column:
    """``matched, length`` of the best stretch of two aligned word arrays.

    It has the most equal words of all stretches with at most one word in four
    replaced.  Null when no stretch holds ``min_matched`` equal words.
    """
    places = F.filter(F.transform(F.zip_with(document, passage, lambda a, b: a == b), lambda same, i: F.when(same, i)),
                      lambda place: place.isNotNull())
    nothing = F.lit(None).cast("struct<matched: int, length: int>")

    def best(places: Column) -> Column:
        def narrow(found: Column, matched: Column) -> Column:
            # Of the stretches that begin and end with an equal word and hold so many, the shortest has fewest replaced.
            length = F.array_min(F.transform(F.sequence(F.lit(0), F.size(places) - matched), lambda first:
                                             F.get(places, first + matched - 1) - F.get(places, first) + 1))
            fitting = F.filter(F.array(F.struct(matched.alias("matched"), length.alias("length"))),
                               lambda one: 3 * one["length"] <= 4 * one["matched"])
            return F.when(found.isNotNull(), found).otherwise(F.get(fitting, F.lit(0)))

        counts = F.sequence(F.size(places), F.lit(min_matched), F.lit(-1))
        return F.when(F.size(places) >= min_matched, F.aggregate(counts, nothing, narrow))

    # As an array's only element, the places are found once and not wherever they are named.
    return F.get(F.transform(F.array(places), best), F.lit(0))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, min_matched: int = 12,
                           masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id, item_id, matched_words, passage_words, n_items``.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark.  A document is marked when at least ``min_matched`` words of an
    item stand in it in order, with at most one word in four replaced.  The row
    names the item with the longest match (ties: the smallest id) and counts all
    matching items.  Null, empty and shorter texts match nothing; benchmark items
    with equal words count as one, under their smallest id.
    """
    stretches = passages(benchmark).where(F.size("words") >= min_matched).withColumn("passage", F.xxhash64("words"))
    # A seed names its passage only; the passage's words join the few hits later.
    seeds = seeded(stretches, masks).select("seed", "passage", F.col("at").alias("passage_at"), F.size("words").alias("passage_size"))
    shift = (F.col("at") - F.col("passage_at")).alias("shift")
    # The benchmark's seeds are broadcast only when counted to be few; else both sides are joined by seed.
    if seeds.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        hits = seeded(tokens(docs), masks).join(F.broadcast(seeds), "seed").select("doc_id", "words", "passage", "passage_size", shift)
        stretches = F.broadcast(stretches)
    else:
        checkpoint_root(docs.sparkSession)
        likely = sieved(seeded(tokens(docs), masks).select("doc_id", "at", "seed"), seeds, column="seed", bits=SEED_BITS)
        places = likely.join(seeds, "seed").select("doc_id", "passage", "passage_size", shift).distinct().checkpoint()
        hits = places.join(tokens(sieved(docs, places)), "doc_id")
    # Many seeds hit one passage at one place: keep a single row with the words to compare.
    first = F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.col("passage_size") - first, F.size("words") - first - F.col("shift"))
    aligned = hits.select("doc_id", "passage", first.alias("first"),
                          F.slice("words", first + F.col("shift") + 1, length).alias("document")).distinct() \
        .join(stretches.withColumnRenamed("words", "whole"), "passage") \
        .select("doc_id", "item_id", "document", F.slice("whole", F.col("first") + 1, F.size("document")).alias("passage"))
    matches = aligned.select("doc_id", "item_id", overlap(F.col("document"), F.col("passage"), min_matched).alias("found")) \
        .groupBy("doc_id", "item_id").agg(F.max("found").alias("found")).where("found is not null") \
        .select("doc_id", "item_id", "found.*")
    return matches.groupBy("doc_id").agg(
        F.max(F.struct("matched", "length", (-F.col("item_id")).alias("item"))).alias("best"),
        F.count("*").alias("n_items"),
    ).select("doc_id", (-F.col("best.item")).alias("item_id"), F.col("best.matched").alias("matched_words"),
             F.col("best.length").alias("passage_words"), "n_items")
