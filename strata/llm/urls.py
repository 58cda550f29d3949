"""URL filter: rules for known hosts, and boosted trees on a URL's looks for all others."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import lower_ascii

#: Verdict, host, path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
FEATURES = ["_length", "_host_length", "_depth", "_dots", "_hyphens", "_digits", "_entropy", "_parameters", "_suffix_blocked", "_suffix_seen"]
#: File endings whose statistics are kept: the most frequent ones.
SUFFIXES = 1000


def with_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A to Z in lower case) and ``path``; both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0))
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def with_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add ``rule`` (host and path of the longest rule that fits, else null) and ``ruled`` (its verdict)."""
    fitting = []
    for verdict, host, path in rules:
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name = host + path
        fitting.append(F.when(fits, F.struct(F.lit(len(name)).alias("size"), F.lit(name).alias("rule"), F.lit(verdict).alias("verdict"))))
    best = F.array_max(F.array(*fitting))
    return pages.withColumn("rule", best["rule"]).withColumn("ruled", best["verdict"])


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def _suffix() -> Column:
    """How the path ends: a file ending like ``.html``, a slash, or empty for anything else."""
    return lower_ascii(F.regexp_extract("path", "([.][A-Za-z0-9]{1,8}|/)$", 1))


def with_features(pages: DataFrame, suffixes: DataFrame, url_col: str = "url", label: Column | None = None) -> DataFrame:
    """Add the lexical features; ``suffixes`` has the labelled and the blocked rows of path endings.

    A row with a ``label`` (1: blocked) of its own is left out of its ending's statistics.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda h, p: h - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    pages = pages.withColumn("_suffix", _suffix()).join(F.broadcast(suffixes), "_suffix", "left")
    own, one = (F.lit(0), F.lit(0)) if label is None else (label, F.lit(1))
    # Shares shrink towards a half, so that rare endings don't decide alone.
    rows, blocked = F.coalesce("_rows", one) - one, F.coalesce("_blocked", own) - own
    return pages.withColumns(
        {
            "_length": F.length(url).cast("double"),
            "_host_length": F.length("host").cast("double"),
            "_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "_dots": F.regexp_count("host", F.lit("[.]")).cast("double"),
            "_hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "_digits": _share(url, "[0-9]"),
            "_entropy": entropy,
            "_parameters": F.regexp_count(url, F.lit("[?&][^&#]+")).cast("double"),
            "_suffix_blocked": (blocked + 5) / (rows + 10),
            "_suffix_seen": F.log1p(rows),
        }
    ).drop("_suffix", "_rows", "_blocked")


def judge(pages: DataFrame, url_col: str = "url", rules=RULES, sample: int = 20_000, trees: int = 8, depth: int = 4) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``: ``allow`` or ``block``.

    Where no rule fits, boosted trees decide. They learn from about ``sample``
    of the URLs that rules do judge, picked by a hash of the URL, where both
    verdicts weigh the same. No feature tells them the host or the directory,
    by which the rules go. Without both verdicts to learn from, the one there
    is holds, or ``allow``. Columns of the four names are replaced.
    """
    judged = with_rule(with_parts(pages, url_col), rules)
    labelled = judged.where("ruled is not null").select(url_col, "host", "path", (F.col("ruled") == "block").cast("double").alias("_label"))
    counts = {r[0]: r[1] for r in labelled.groupBy("_label").count().collect()}
    if len(counts) < 2:
        only = "block" if 1.0 in counts else "allow"
        return judged.withColumn("verdict", F.coalesce("ruled", F.lit(only))).drop("ruled")
    suffixes = labelled.groupBy(_suffix().alias("_suffix")).agg(F.count("*").alias("_rows"), F.sum("_label").alias("_blocked"))
    suffixes = suffixes.orderBy(F.desc("_rows"), "_suffix").limit(SUFFIXES)
    draw = F.pmod(F.xxhash64(url_col), F.lit(1 << 30)) / (1 << 30)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    learned = vectors.transform(with_features(labelled.where(draw < sample / sum(counts.values())), suffixes, url_col, F.col("_label")))
    learned = learned.withColumn("_weight", F.when(F.col("_label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values()))
    model = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", maxIter=trees, maxDepth=depth, seed=1)
    model = model.setPredictionCol("_verdict").setRawPredictionCol("_raw").setProbabilityCol("_odds").fit(learned.select("_features", "_label", "_weight"))
    scored = model.transform(vectors.transform(with_features(judged, suffixes, url_col)))
    guess = F.when(vector_to_array("_odds")[1] >= 0.5, "block").otherwise("allow")
    found = ["host", "path", "rule", "verdict"]
    return scored.withColumn("verdict", F.coalesce("ruled", guess)).select(*[c for c in pages.columns if c not in found], *found)
