"""Show what each document filter removes, in every order the filters can run in.

A document's failed filters are the bits of one number, so all that an audit
needs is a count of documents for each number: the mask cells.  A recursive
query then grows every order letter by letter.  It carries the bits of the
filters applied so far and joins the cells on them, so each level yields what
one more filter removes.

The filters, by letter:

* A: fewer than 100 words
* B: fewer than 80 distinct words in 100
* C: more than 10 capitals (A-Z) in 100 characters
* D: holds one of ``#$%&*|``
* E: repeats the text of a document with a smaller doc_id, removed or not
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import stored
from aerolake.operators.joins import left_lookup_join

LETTERS = "ABCDE"
REPEATS = 1 << LETTERS.index("E")

ORDERS = """
with recursive orders as (
    select part, letter as filter_order, bit as applied, array(step) as steps
    from {cells} where applied = 0
    union all
    select o.part, o.filter_order || c.letter, o.applied | c.bit, array_append(o.steps, c.step)
    from orders o join {cells} c on o.part = c.part and o.applied = c.applied
)
select part, filter_order, steps from orders where length(filter_order) = {filters} limit all
"""


def failed_alone(text: Column) -> Column:
    """The bits of the filters A to D that ``text`` fails, whatever other texts hold."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n_words = F.size(words)
    fails = [
        n_words < 100,
        100 * F.size(F.array_distinct(words)) < 80 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text),
        F.regexp_like(text, F.lit("[#$%&*|]")),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents of a part fail exactly these filters."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = documents.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
        failed_alone(text).alias("alone"),
    )
    # Repeats of a whole row become one row with a count, so no key below is common.
    judged = stored(judged, "filter_audit").groupBy("doc_id", "part", "text_key", "alone").agg(F.count("*").alias("rows"))
    first = judged.groupBy(F.col("text_key").alias("first_key")).agg(F.min("doc_id").alias("first_id"))
    marked = labels.groupBy(F.col("doc_id").alias("marked_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    known = judged.join(first, (F.col("text_key") == F.col("first_key")) & (F.col("doc_id") == F.col("first_id")), "left")
    repeats = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return (
        left_lookup_join(known, marked.where("good or toxic"), "doc_id", "marked_id", salt_columns=["text_key"])
        .groupBy("part", (F.col("alone") + F.when(repeats, REPEATS).otherwise(0)).alias("failed"))
        .agg(
            F.sum("rows").alias("documents"),
            F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"),
        )
    )


def next_steps(cells: DataFrame) -> DataFrame:
    """(part, applied, letter, bit, step): what each filter does once the filters in ``applied`` have run."""
    letters = F.array(*[F.struct(F.lit(letter).alias("letter"), F.lit(1 << bit).alias("bit")) for bit, letter in enumerate(LETTERS)])
    failed, applied, bit = F.col("failed"), F.col("applied"), F.col("bit")
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(applied) != 0

    def total(condition: Column, of: str | Column = "documents") -> Column:
        return F.sum(F.when(condition, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("long")

    # Of all orders, a document is removed by each filter that it fails equally often.
    share = F.col("documents") * (F.lit(factorial(len(LETTERS))) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    return (
        cells.withColumn("applied", F.explode(F.sequence(F.lit(0), F.lit((1 << len(LETTERS)) - 1))))
        .select("*", F.inline(F.filter(letters, lambda x: x["bit"].bitwiseAND(F.col("applied")) == 0)))
        .groupBy("part", "applied", "letter", "bit")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(failed == bit).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
            total(fails, share).alias("shapley"),
        )
        .select(
            "part", "applied", "letter", "bit",
            F.struct("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").alias("step"),
        )
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters removes, for each language.

    ``documents`` needs doc_id, text and lang; ``labels`` doc_id, quality and
    toxic.  Columns: part (the language; NULL is the empty string),
    filter_order, step (from 1; its filter is that letter of the order), and
    counts of documents: kept after the step; removed by it; redundant (fail
    its filter, but went earlier); unique_fails (fail no other filter);
    good_lost and toxic_lost (removed here, labelled quality 1 or toxic 1); and
    shapley, what its filter removes summed over all orders.

    NULL texts are empty texts.  Repeated rows count each time and don't repeat
    each other, as their doc_id is the same.  Without a doc_id a document
    has no label and repeats nothing.  No documents give no rows.
    """
    steps = stored(next_steps(failure_cells(documents, labels)), "filter_audit")
    orders = documents.sparkSession.sql(ORDERS, cells=steps, filters=len(LETTERS))
    return orders.select("part", "filter_order", F.posexplode("steps").alias("at", "found")).select(
        "part", "filter_order", (F.col("at") + 1).cast("int").alias("step"), "found.*"
    )
