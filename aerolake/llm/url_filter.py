"""Allow or block URLs by listed rules, and by a model learnt from them for the rest.

A rule is a host and the start of a path.  It fits URLs of that host and its
subdomains, and the longest rule that fits decides.  URLs that no rule fits are
judged by gradient-boosted trees on what their text looks like and on how often
URLs with the same host endings, or the same first part of the path, were
blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import stored

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MAX_TRAINING_ROWS = 20_000
TREES = 15
DEPTH = 4
# A group counts as if it had also been seen so many times at the overall rate.
PRIOR_ROWS = 5.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and where there is no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or NULL."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _groups(host: Column, path: Column) -> list[Column]:
    """What URLs are grouped by to learn how often their like is blocked."""
    return [F.substring_index(host, ".", -1), F.substring_index(host, ".", -2), F.split_part(path, F.lit("/"), F.lit(2))]


def _looks(url: Column, host: Column, path: Column) -> list[Column]:
    """Length, depth, share of digits, entropy of characters, number of parameters, and more of that kind."""
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.split(url, "")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.filter(letters, lambda c: c != "")), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    return [
        F.length(url), F.length(host), F.length(path), count(path, "/[^/]"), count(host, r"\."), count(host, "-"),
        count(url, "[0-9]") / length, entropy, count(url, "[?&][^=&#]+="), F.when(url.startswith("https"), 1).otherwise(0),
    ]


def judge_urls(urls: DataFrame, rules: dict[str, str] = RULES, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Return ``urls`` with host, path, rule, verdict and block_score (the model's probability of ``block``).

    Needs a ``url``; columns with one of the new names are replaced.  The model
    learns from about ``max_rows`` URLs that rules decide, picked by a hash of
    the URL.  If those all have one verdict, or there are none, the model gives
    that verdict, or ``allow``.  NULL URLs count as empty.
    """
    kept = [c for c in urls.columns if c.lower() not in {"host", "path", "rule", "verdict", "block_score"}]
    host, path = url_parts(F.col("url").cast("string"))
    judged = urls.select(*kept, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    text = F.coalesce(F.col("url").cast("string"), F.lit(""))
    looks = F.array(*[c.cast("double") for c in _looks(text, F.col("host"), F.col("path"))])

    decided = judged.where("rule is not null").select("url", "host", "path", (listed == "block").cast("double").alias("label"), looks.alias("looks"))
    total = decided.select("label").count()
    picked = F.pmod(F.xxhash64("url"), F.lit(1_000_003)) < int(1_000_003 * max_rows / max(total, 1)) + 1
    sample = stored(decided.where(picked), "url_filter")
    rows, rate = sample.agg(F.count("*"), F.avg("label")).first()
    if not rows or rate in (0.0, 1.0):
        score = F.lit(rate or 0.0)
        return judged.withColumn("verdict", F.coalesce(listed, F.when(score >= 0.5, "block").otherwise("allow"))).withColumn("block_score", score)

    features, training = F.col("looks"), sample
    for number, group in enumerate(_groups(F.col("host"), F.col("path"))):
        seen, blocked = f"__seen_{number}", f"__blocked_{number}"
        # At most one row for each row of the sample, whose size is bounded.
        rates = stored(sample.groupBy(group.alias(f"__group_{number}")).agg(F.count("*").alias(seen), F.sum("label").alias(blocked)), "url_filter")
        training = training.join(F.broadcast(rates), group == F.col(f"__group_{number}"))
        judged = judged.join(F.broadcast(rates), group == F.col(f"__group_{number}"), "left")

    def rates_without(own_rows: Column, own_label: Column) -> Column:
        found = []
        for number in range(3):
            others = F.coalesce(F.col(f"__seen_{number}"), F.lit(0)) - own_rows
            blocked = F.coalesce(F.col(f"__blocked_{number}"), F.lit(0.0)) - own_label
            found += [F.when(others > 0, (blocked + PRIOR_ROWS * rate) / (others + PRIOR_ROWS)).otherwise(rate), F.log1p(F.greatest(others, F.lit(0)))]
        return F.array(*found)

    training = training.select("label", array_to_vector(F.concat(features, rates_without(F.lit(1), F.col("label")))).alias("features"))
    training = training.coalesce(2).persist()  # every tree reads the rows several times
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(training)
    training.unpersist()
    scored = model.transform(judged.withColumn("features", array_to_vector(F.concat(looks, rates_without(F.lit(0), F.lit(0.0))))))
    score = vector_to_array("probability")[1]
    return scored.select(
        *kept, "host", "path", "rule", F.coalesce(listed, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score")
    )
