"""URL filter: host and path rules first, gradient-boosted trees on the address's spelling for all others.

The rules judge the URLs they fit, and these verdicts are also the labels that
the trees learn from.  Parsing, rules, features and prediction are column
expressions and Spark's own tree ensemble.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.samples import sample_per_class
from trendlens.operators.joins import broadcast_if_small

ADDRESS = r"://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_length", "suffix_blocked"]


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), upper, upper.lower())


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or null.

    A rule is a verdict and a host with a path, such as ``("block", "net/es/")``.
    It fits its host and all subdomains, where the URL's path starts with its
    own.  Of rules of one length, the one with the longer host counts.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), -r[1].index("/"), r)):
        host, path = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _entropy(text: str) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(F.col(text), c, F.lit("")))) / size
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def _spelling(urls: DataFrame) -> DataFrame:
    size = F.greatest(F.length("address"), F.lit(1))
    return urls.withColumns({
        "suffix": _suffix(),
        "url_length": F.length("address").cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/+[^/]")).cast("double"),
        "host_labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "digit_ratio": F.regexp_count("address", F.lit("[0-9]")) / size,
        "entropy": F.coalesce(_entropy("address"), F.lit(0.0)),
        "parameters": F.regexp_count("address", F.lit("[?&][^&#]")).cast("double"),
        "hyphens": F.regexp_count("address", F.lit("[-_]")).cast("double"),
        "suffix_length": F.length(_suffix()).cast("double"),
    })


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], per_verdict: int = 2_000, trees: int = 12, depth: int = 4,
                seed: int = 5) -> DataFrame:
    """Columns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``, one row per input row.

    ``verdict`` is the longest fitting rule's, else ``block`` if the trees give
    a chance of one half or more, ``score``, that the URL is to be blocked.
    They are fitted on about ``per_verdict`` URLs at most of each verdict that a
    rule gives, chosen by a hash; how often a suffix is blocked is counted over
    all of them.  If the rules give one verdict only or none, no
    tree is grown: the others get that verdict, or ``allow``.

    Null URLs and those without ``://`` have an empty host and path and are
    judged like any other.  Repeated rows stay; other columns are left out.
    """
    judged = pages.select("page_id", F.coalesce("url", F.lit("")).alias("address"), host_of("url").alias("host"), path_of("url").alias("path"))
    judged = judged.withColumn("found", longest_rule(rules)).select(
        "page_id", "address", "host", "path", "found.rule", F.col("found.verdict").alias("given"))
    labelled = judged.where("given IS NOT NULL").select("page_id", "address", "host", "path", "given")
    learned = sample_per_class(labelled, "given", ["page_id", "address"], per_verdict)
    learned = _spelling(learned).withColumn("label", (F.col("given") == "block").cast("double"))
    # A bounded sample: one partition spares the many small tasks of each tree level.
    learned = learned.repartition(1).checkpoint()
    verdicts = {r[0] for r in learned.select("given").distinct().collect()}
    columns = ["page_id", "host", "path", "rule"]
    if len(verdicts) < 2:
        rest = next(iter(verdicts), "allow")
        return judged.select(*columns, F.coalesce("given", F.lit(rest)).alias("verdict"), F.lit(float(rest == "block")).alias("score"))

    # Blocked share of each suffix among all URLs that a rule judges, drawn towards one half where there are few.
    blocked = F.count_if(F.col("given") == "block")
    suffixes = labelled.groupBy(_suffix().alias("suffix")).agg(((blocked + 1) / (F.count("given") + 2)).alias("suffix_blocked"))
    suffixes = broadcast_if_small(suffixes.checkpoint())
    share = F.coalesce("suffix_blocked", F.lit(0.5))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assembler.transform(learned.join(suffixes, "suffix", "left").withColumn("suffix_blocked", share)).select("features", "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, stepSize=0.3).fit(known)
    asked = _spelling(judged).join(suffixes, "suffix", "left").withColumn("suffix_blocked", share)
    scored = model.transform(assembler.transform(asked)).withColumn("score", vector_to_array("probability")[1])
    verdict = F.coalesce("given", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select(*columns, verdict.alias("verdict"), "score")
