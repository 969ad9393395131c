"""Mix sources to target weights by a low-discrepancy schedule of equal blocks.

Each source's documents are put in a fixed shuffled order and read as one run
of words, cut into blocks of ``BLOCK_WORDS``.  The schedule walks along
golden-ratio points: each falls into the stretch of [0, 1) that belongs to a
source in proportion to its share, so that any part of the schedule, long or
short, holds the sources near their weights.  The slots of a source, ranked in
order, take its blocks in turn and start over when the source is used up.

Rows are numbered and summed within bounded chunks first, so that a source may
hold any part of the corpus.  Only the list of sources, one row each, is
ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tables import small_side, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
CHUNK_ROWS = 10_000
STRETCHES = 1024
GOLDEN = 0.6180339887498949


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: its number, size, documents and target in words.

    Sources are ordered by name, NULL last, and weigh ``WEIGHTS`` in turn.
    Together they get as many words as there are.  No source gets more than
    ``MAX_REPEATS`` times its size; what it cannot take goes to the others by
    weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS))
    limit = MAX_REPEATS * F.col("source_size")
    # Sources that reach their limit come first in the order of limit / weight.
    by_limit = Window.orderBy(limit / F.col("weight"), "source_no")
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    return (
        sources.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("level", (total - before) / rest)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
        .select("source_no", "source", "source_size", "documents", "target")
    )


def block_schedule(sources: DataFrame) -> DataFrame:
    """The order in which blocks are read: (slot, source_no, block, words, block_words).

    ``words`` is less than ``block_words`` only where a source's last slot
    stops at its target.
    """
    size, target = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / BLOCK_WORDS)
    whole = F.floor(target / size)
    needs = whole * blocks + F.ceil((target - whole * size) / BLOCK_WORDS)
    sources = sources.where("source_size > 0").select("source_no", "source_size", target.alias("wanted"), blocks.alias("blocks"), needs.alias("needs"))
    slots, last_source = (x or 0 for x in sources.agg(F.sum("needs"), F.max("source_no")).first())
    upto = F.sum("needs").over(Window.orderBy("source_no")) / max(slots, 1)
    stretches = sources.withColumn("hi", upto).withColumn("lo", F.col("hi") - F.col("needs") / max(slots, 1)).withColumn(
        "stretch", F.explode(F.sequence(F.floor(F.col("lo") * STRETCHES), F.floor(F.col("hi") * STRETCHES)))
    )
    points = sources.sparkSession.range(slots).withColumn("point", ((F.col("id") + 0.5) * GOLDEN) % 1.0)
    drawn = (
        points.withColumn("stretch", F.floor(F.col("point") * STRETCHES))
        .join(stretches, "stretch")
        .where("point >= lo and point < hi")
        .select("source_no", "id", F.floor(F.col("id") / CHUNK_ROWS).alias("chunk"))
    )
    chunks = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("drawn"))
    ahead = F.coalesce(F.sum("drawn").over(Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = drawn.join(chunks.withColumn("ahead", ahead), ["source_no", "chunk"]).select(
        "source_no",
        F.col("id").alias("slot"),
        (F.col("ahead") + F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("id")) - 1).alias("rank"),
    )
    # Points miss a source's share by a few slots at most; those are read at the end.
    late = (
        sources.join(chunks.groupBy("source_no").agg(F.sum("drawn").alias("drawn")), "source_no", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .where("drawn < needs")
        .select("source_no", F.explode(F.sequence("drawn", F.col("needs") - 1)).alias("rank"))
        .select("source_no", (F.col("rank") * (last_source + 1) + F.col("source_no") + slots).alias("slot"), "rank")
    )
    block = F.col("rank") % F.col("blocks")
    read_before = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + block * BLOCK_WORDS
    block_words = F.least(F.lit(BLOCK_WORDS), F.col("source_size") - block * BLOCK_WORDS)
    return (
        ranked.union(late).join(sources, "source_no").where("rank < needs")
        .select("slot", "source_no", block.alias("block"), F.least(block_words, F.col("wanted") - read_before).alias("words"), block_words.alias("block_words"))
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken) for every row of ``documents``.

    Reads ``doc_id``, ``text`` and ``source``.  ``taken`` is the number of
    words the mix reads from the document, repeats counted; at most
    ``MAX_REPEATS`` times its size.  NULL sources form one source.  NULL and
    empty texts have size 0, and nothing is taken from them.
    """
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size")), "mixing")
    sources = stored(source_targets(sized), "mixing")
    schedule = block_schedule(sources)

    named = sources.select(F.col("source").alias("name"), "source_no", "source_size", "documents", "target")
    turn = F.xxhash64("doc_id", F.lit("order of reading"))
    chunk = F.floor((F.shiftrightunsigned(turn, 12) / 2.0**52) * F.ceil(F.col("documents") / CHUNK_ROWS))
    placed = (
        sized.join(small_side(named), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("turn", turn)
        .withColumn("chunk", chunk)
    )
    chunks = placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    ahead = F.coalesce(F.sum("words").over(Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    in_turn = Window.partitionBy("source_no", "chunk").orderBy("turn", "doc_id", "size")
    placed = (
        placed.join(chunks.select("source_no", "chunk", ahead.alias("ahead")), ["source_no", "chunk"])
        .withColumn("place", F.row_number().over(in_turn))
        .withColumn("start", F.col("ahead") + F.sum("size").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    used = schedule.groupBy("source_no", "block").agg(
        F.count_if(F.col("words") == F.col("block_words")).alias("times"),
        F.coalesce(F.max(F.when(F.col("words") < F.col("block_words"), F.col("words"))), F.lit(0)).alias("part"),
    )
    blocks = F.when(
        F.col("size") > 0, F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))
    )
    begin = F.greatest(F.col("start") - F.col("block") * BLOCK_WORDS, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * BLOCK_WORDS, F.lit(BLOCK_WORDS))
    taken = F.col("times") * (end - begin) + F.greatest(F.least("part", end) - begin, F.lit(0))
    return (
        placed.withColumn("block", F.explode_outer(blocks))
        .join(used, ["source_no", "block"], "left")
        .groupBy("source_no", "chunk", "place")
        .agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")], F.coalesce(F.sum(taken), F.lit(0)).cast("long").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )
