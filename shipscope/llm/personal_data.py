"""Personal data in texts: fixed forms, and identifiers that are known by the words before them.

Addresses and numbers of a fixed form are seeds. The words in front of them are patterns; patterns
that mostly lead to known identifiers vouch for the other strings that they lead to, and those for
further patterns. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.llm.common import documents, durable, whole_text
from shipscope.llm.spans import apart, hits, named, spans, written

# Possessive repeats give the same matches as greedy ones here, in time that grows with the text alone.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word of letters, digits and hyphens, of any length, with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9-])(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]++"
KINDS = (*PATTERNS, "identifier")
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit holds: from the right, every second digit counts double."""
    figures = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
    values = F.transform(
        figures,
        lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(
            F.when(x.cast("int") > 4, x.cast("int") * 2 - 9).otherwise(x.cast("int") * 2)
        ),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(value: Column, digits: int) -> Column:
    """Whether a match is what its ``kind`` says."""
    is_kind = lambda name: F.col("kind") == KINDS.index(name)
    count = F.length(_digits(value))
    return (
        F.when(is_kind("ip"), value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(is_kind("card"), count.between(16, 19) & _luhn(_digits(value)))
        .when(is_kind("phone"), count.between(8, 15))
        .when(is_kind("identifier"), count >= digits)
        .otherwise(True)
    )


def find_personal_data(
    docs: DataFrame, support: int = 3, confidence: float = 0.8, everyday: int = 20, digits: int = 3
) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its spans by kind and start.

    ``found`` is an array of (order, start, end, kind, value). E-mail and IP addresses, card and phone
    numbers are always reported. An identifier is added where the two words before it are a pattern
    trusted with at least ``confidence``. A pattern's trust is the mean belief in the distinct strings
    it leads to, one doubtful string more counted for caution; it needs ``support`` believed strings.
    A string's belief is the chance that not all of its trusted patterns err. Seeds are believed
    throughout. Strings that nothing is known of do not count, however many there are; only those that
    follow more than ``everyday`` patterns, none of them trusted, speak against a pattern. Patterns are
    added until the believed strings lead to no further one. Words with fewer than ``digits`` digits are
    no identifiers.

    A null text has no spans; repeated rows each get a row and their strings count once. Other
    columns are not read.
    """
    patterns = enumerate([*PATTERNS.values(), IDENTIFIER])
    found = F.concat(*(hits(F.col("text"), kind, pattern, words=True) for kind, pattern in patterns))
    scanned = durable(
        docs.select("doc_id", whole_text().alias("text"))
        .select("doc_id", found.alias("hits"), F.monotonically_increasing_id().alias("row"))
    )
    fixed = F.col("kind") < KINDS.index("identifier")
    placed = durable(apart(spans(scanned).where(_valid(F.col("value"), digits)), fixed).withColumnRenamed("before", "pattern"))
    edges = durable(
        placed.where("pattern <> ''")
        .groupBy("pattern", "value")
        .agg(F.max(F.when(fixed, 1.0).otherwise(0.0)).alias("seed"))
    )
    seeds = F.col("seed") > 0
    contexts = edges.groupBy("value").agg(F.count("*").alias("contexts"))
    edges = durable(edges.join(contexts, "value"))
    trusted = durable(edges.select("pattern", F.lit(0.0).alias("trust")).limit(0))
    while True:
        vouched = (
            edges.join(trusted, "pattern")
            .groupBy("value")
            .agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("vouched"))
        )
        judged = edges.join(vouched, "value", "left").where(
            seeds | F.col("vouched").isNotNull() | (F.col("contexts") > everyday)
        )
        belief = F.greatest("seed", F.coalesce("vouched", F.lit(0.0)))
        more = durable(
            judged.withColumn("belief", belief)
            .groupBy("pattern")
            .agg(
                (F.sum("belief") / (F.count("*") + 1)).alias("trust"),
                F.count_if(F.col("belief") >= confidence).alias("known"),
            )
            .where((F.col("known") >= support) & (F.col("trust") >= confidence))
            .select("pattern", "trust")
            .join(trusted, "pattern", "left_anti")
        )
        if more.isEmpty():
            break
        trusted = durable(trusted.unionByName(more))
    added = placed.where(~fixed).join(trusted, "pattern", "left_semi")
    span = F.struct(F.col("kind").alias("order"), "start", "end", named(F.col("kind"), KINDS).alias("kind"), "value")
    reported = placed.where(fixed).unionByName(added).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    return scanned.select("row", "doc_id").join(reported, "row", "left").select("doc_id", F.coalesce("found", F.array()).alias("found"))


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    found = F.col("found")
    base = F.filter(found, lambda x: x["kind"] != "identifier")
    count = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
    return find_personal_data(documents(spark, folder)).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(found).alias("spans"),
        count("identifier").alias("n_identifier"),
    )
