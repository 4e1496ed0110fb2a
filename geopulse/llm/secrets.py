"""Secret scanning with a trigram inverted index.

Every rule is a regular expression. From its mandatory literals follows a
Boolean query over trigrams: a text can only match if it holds all trigrams of
at least one alternative. The index posts each document under the trigrams
that the rules need; joining the postings with the queries leaves the
candidates of each rule, and only these are searched with the expression
itself. A rule without mandatory trigrams searches every document. All
steps are DataFrame operations.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """An expression; of its matches those count whose ``group`` has ``at_least`` characters."""

    kind: str
    pattern: str
    group: int
    at_least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("repo_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)


def literal_runs(tokens: list) -> list[list[str]]:
    """Alternatives of a parsed expression, each as the literal runs that a match must contain."""
    ways = [[""]]
    for kind, value in tokens:
        if kind is op.LITERAL:
            ways = [[*way[:-1], way[-1] + chr(value).lower()] for way in ways]
            continue
        if kind is op.SUBPATTERN:
            parts = literal_runs(value[-1])
        elif kind is op.BRANCH:
            parts = [way for branch in value[1] for way in literal_runs(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            parts = [[""], *literal_runs(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            parts = [[*way, ""] for way in literal_runs(value[2])]
        else:
            parts = [["", ""]]
        ways = [[*way[:-1], way[-1] + part[0], *part[1:]] for way, part in product(ways, parts)]
    return ways


def trigram_query(pattern: str) -> list[set[str]]:
    """Lower-case trigram sets of which a matching text holds at least one whole; empty if all texts may match."""
    ways = [{run[i : i + 3] for run in way for i in range(len(run) - 2)} for way in literal_runs(list(parser.parse(pattern)))]
    return ways if all(ways) else []


def candidates(docs: DataFrame, rules: tuple[Rule, ...], doc_id: str, text: str) -> DataFrame:
    """doc_id and the ``kinds`` of rules that its text may match, by intersecting trigram postings.

    The queries are broadcast: they have one row per trigram of a rule.
    """
    queries = [(rule.kind, way, trigram, len(trigrams)) for rule in rules for way, trigrams in enumerate(trigram_query(rule.pattern)) for trigram in sorted(trigrams)]
    needed = sorted({trigram for _, _, trigram, _ in queries})
    wanted = docs.sparkSession.createDataFrame(queries, "kind string, way int, trigram string, needed int")
    lower = docs.select(F.col(doc_id).alias("doc_id"), F.lower(text).alias("lower"))
    held = [F.when(F.contains("lower", F.lit(trigram)), F.lit(trigram)) for trigram in needed]
    postings = lower.select("doc_id", F.explode(F.array_compact(F.array(*held))).alias("trigram"))
    found = postings.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "way", "needed").agg(F.count_distinct("trigram").alias("held"))
    return found.filter("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Every match of a rule: the characters since the match before it, its own and those of its group."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    sizes = F.transform(
        parts,
        lambda part, n: F.struct(
            F.lit(number).alias("kind"),
            n.alias("n"),
            F.char_length(part["gap"]).alias("gap"),
            F.char_length(part["whole"]).alias("size"),
            F.char_length(part["value"]).alias("value"),
        ),
    )
    return F.filter(sizes, lambda match: match["size"].isNotNull())


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ``secrets`` for every row of ``docs``: structs of start, rule (its number), kind and end.

    Positions count characters and exclude the end. Per rule, matches are the
    leftmost ones that do not overlap; spans are in the order of start and
    rule. A null text has none. Rows with equal or missing ids are searched
    one by one.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    maybe = candidates(docs, rules, doc_id, text).withColumnRenamed("doc_id", "candidate")
    texts = texts.join(maybe, texts["doc_id"].eqNullSafe(maybe["candidate"]), "left")
    none = F.array().cast("array<struct<kind: int, n: int, gap: int, size: int, value: int>>")
    searched = [
        F.when(F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(rule.pattern), _matches(F.col("text"), i, rule))
        for i, rule in enumerate(rules)
    ]
    matches = F.concat(*(F.coalesce(found, none) for found in searched))
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches"))
    rows = rows.select("row", "doc_id", F.explode_outer("matches").alias("match")).select("row", "doc_id", "match.*")
    so_far = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("n"))
    least = F.element_at(F.array(*(F.lit(rule.at_least) for rule in rules)), F.col("kind") + 1)
    kind = F.element_at(F.array(*(F.lit(rule.kind) for rule in rules)), F.col("kind") + 1)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), F.col("kind").alias("rule"), kind.alias("kind"), "end")
    spans = rows.withColumn("end", so_far).select("row", "doc_id", F.when(F.col("value") >= least, span).alias("span"))
    return spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list("span")).alias("secrets")).drop("row")


def count_of_kind(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("bigint")


def spans_text(secrets: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
