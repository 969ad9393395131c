"""Find secrets in texts, and tell live-looking ones from examples that everybody copies.

A sample key from a manual turns up with many owners; a real one stays with
its own.  So the values of all candidates are counted over the whole corpus by
distinct owner and repository.  Tables hold hashes of the values, never the
values themselves.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import small_side, stored

NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
MIXED = "^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])[^0-9]*[0-9]"

# Kinds of secrets in the order in which they are listed: a pattern, and the shortest and longest value.
KINDS = {
    "assign": (NAME + "[A-Za-z0-9+/_.=-]++", 8, 2**31 - 1),
    "access": ("AKIA[A-Z0-9]++", 16, 2**31 - 1),
    "hex": ("[0-9a-f]{32,}+", 32, 2**31 - 1),
    "random": ("[A-Za-z0-9_-]{20,}+", 20, 200),
}
# A value that this many owners have is an example.
EXAMPLE_OWNERS = 3
BLOCK = 512


def running_totals(lengths: Column) -> Column:
    """The sums of the first one, two, ... numbers of an array.

    Appending to an array copies it, so totals are built in blocks; otherwise
    the time would grow with the square of the array's length.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.size(lengths), F.lit(BLOCK)), lambda at: F.slice(lengths, at + 1, BLOCK))
    last = lambda totals: F.element_at(totals, -1)

    def add_block(done: Column, block: Column) -> Column:
        return F.array_append(done, F.aggregate(block, F.array(last(last(done))), lambda sums, n: F.array_append(sums, last(sums) + n)))

    done = F.aggregate(blocks, F.array(F.array(F.lit(0))), add_block)
    return F.flatten(F.transform(done, lambda sums: F.slice(sums, 2, F.size(sums))))


def _candidates(text: Column, kind: str, matches: Column) -> Column:
    """Where each match of a kind stands, if its value fits: (start, listed, kind, end, value), the value hashed."""
    pattern, shortest, longest = KINDS[kind]
    ends = running_totals(F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m)))

    def candidate(match: Column, end: Column) -> Column:
        value = F.regexp_replace(match, f"^{NAME}", "") if kind == "assign" else match
        fits = F.length(value).between(shortest, longest)
        if kind == "random":
            fits &= F.regexp_like(value, F.lit(MIXED))
        return F.when(
            fits,
            F.struct(
                (end - F.length(match)).alias("start"), F.lit(list(KINDS).index(kind)).alias("listed"), F.lit(kind).alias("kind"),
                end.alias("end"), F.unhex(F.sha2(value, 256)).alias("value"),
            ),
        )

    return F.when(F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, candidate)))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda c: c["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(candidates: Column) -> Column:
    return F.array_join(F.transform(candidates, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")


def find_candidates(documents: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """(doc_id, owner, repository, text_key, candidates) for every text; candidates by start, then kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select("doc_id", owner.alias("owner"), repository.alias("repository"), text.alias("text"))
    matched = texts.withColumns({kind: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for kind, (pattern, *_) in KINDS.items()})
    by_kind = F.array_compact(F.array(*[_candidates(F.col("text"), kind, F.col(kind)) for kind in KINDS]))
    return matched.select("doc_id", "owner", "repository", F.unhex(F.md5("text")).alias("text_key"), F.array_sort(F.flatten(by_kind)).alias("candidates"))


def value_owners(found: DataFrame) -> DataFrame:
    """(value, owners, repositories): how many distinct ones have each candidate's value."""
    return (
        found.select("owner", "repository", F.explode(F.array_distinct(F.transform("candidates", lambda c: c["value"]))).alias("value"))
        .groupBy("value", "owner", "repository").agg(F.lit(1))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Return the secrets in every text of ``documents``.

    ``owner`` and ``repository`` name the columns that say where a text comes
    from.  Columns: doc_id; n_assign, n_access and n_hex (named values, access
    keys and long hexadecimal numbers, whoever has them); base_sha256 (a
    checksum of where these stand); spans (these and random-looking strings that
    fewer than ``example_owners`` owners have, as kind:start:end, joined by
    commas); n_live and n_examples (how many of ``spans`` have a value that
    fewer owners have, and how many are examples).  Positions count characters
    from 0, and the end is exclusive.

    NULL texts count as empty.  Repeated rows each give a row and count once as
    owners.  A NULL owner is one owner, and a NULL repository one repository.
    """
    found = stored(find_candidates(documents, F.col(owner), F.col(repository)), "secrets")
    hits = found.where(F.size("candidates") > 0)
    examples = stored(value_owners(hits).where(F.col("owners") >= example_owners).select("value"), "secrets")
    # Per text, since all copies of a text hold the same values.
    copied = (
        hits.select("text_key", F.explode(F.transform("candidates", lambda c: c["value"])).alias("value")).distinct()
        .join(small_side(examples), "value")
        .groupBy(F.col("text_key").alias("copied_key")).agg(F.collect_set("value").alias("copied"))
    )
    is_base, none = (lambda c: c["kind"] != "random"), F.array().cast("array<binary>")
    return (
        found.join(small_side(stored(copied, "secrets")), F.col("text_key") == F.col("copied_key"), "left")
        .withColumn("copied", F.coalesce("copied", none))
        .withColumn("base", F.filter("candidates", is_base))
        .withColumn("spans", F.filter("candidates", lambda c: is_base(c) | ~F.array_contains("copied", c["value"])))
        .withColumn("examples", F.filter("spans", lambda c: F.array_contains("copied", c["value"])))
        .select(
            "doc_id",
            *map(_count, ("assign", "access", "hex")),
            F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
            _listed(F.col("spans")).alias("spans"),
            (F.size("spans") - F.size("examples")).cast("long").alias("n_live"),
            F.size("examples").cast("long").alias("n_examples"),
        )
    )
