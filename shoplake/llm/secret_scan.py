"""Find credentials in texts, with built-in functions only.

Each rule's regular expression says which trigrams a match must hold. An inverted index
lists the documents of those trigrams; a rule runs on the documents that satisfy its
Boolean trigram query, and a rule without mandatory trigrams runs on all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.llm.arrays import replace_spans, running, worked_out_once
from shoplake.llm.texts import free_name
from shoplake.llm.trigram_query import holds, query_of, trigrams
from shoplake.session import new_run_dir

SPANS = "array<struct<start:int,rule:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key: its BEGIN line and, if a long base64 run comes next, all up to its END line. If
#: that is missing, fields, long base64 runs and further lines of nothing but base64. Line ends
#: may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"""(?:(?=(?:[\s"'+,;>]|\\[nrt]|(?:Proc-Type|DEK-Info):[^\n\\]*+)*+[A-Za-z0-9+/]{24})"""
    r"(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"""|(?:(?:[\s"',>]|\\[nrt])*+(?:(?:Proc-Type|DEK-Info):[^\n\\]*+|[A-Za-z0-9+/]{24,}+={0,2}+)"""
    r"""|[\x20\t\r"',]*+(?:\n|(?:\\r)?\\n)[\x20\t"'>]*+[A-Za-z0-9+/]++={0,2}+(?=["']|[\x20\t\r,]*+(?![^\n\\])))*+)""")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_index(df: DataFrame, wanted: set[str], id_column: str, text_column: str) -> DataFrame:
    """Postings (``trigram``, ``id``) of the wanted trigrams, letter case aside."""
    # As a lambda's argument the lower-case text is made once, not once for each trigram.
    found = F.transform(F.array(F.lower(text_column)), lambda low: F.array_compact(F.array(
        *(F.when(low.contains(t), F.lit(t)) for t in sorted(wanted)))))[0]
    return df.select(F.explode(found).alias("trigram"), F.col(id_column).alias("id"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect the postings: ``id`` and ``rules``, the numbers of rules that may match there."""
    queries = {k: q for k, r in enumerate(rules) if (q := query_of(r.pattern))}
    wanted = sorted(set().union(*map(trigrams, queries.values())))
    names = {t: f"t{i}" for i, t in enumerate(wanted)}
    held = index.groupBy("id").agg(*(F.bool_or(F.col("trigram") == t).alias(n) for t, n in names.items()))
    has = {t: F.col(n) for t, n in names.items()}
    return held.select("id", F.array_compact(F.array(*(F.when(holds(q, has), F.lit(k)) for k, q in queries.items())))
                       .alias("rules")).where(F.size("rules") > 0)


def spans_of(text: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's matches, from the lengths of the matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("hit"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"))

    def spans(found: Column) -> Column:
        before = running(F.transform(found, lambda p: p["gap"] + F.coalesce(p["hit"], F.lit(0))), lambda a, b: a + b)
        long = F.filter(F.arrays_zip(found.alias("part"), before.alias("at")), lambda x: x["part"]["value"] >= rule.least)
        return F.transform(long, lambda x: F.struct(
            (x["at"] + x["part"]["gap"]).alias("start"), F.lit(number).alias("rule"),
            (x["at"] + x["part"]["gap"] + x["part"]["hit"]).alias("end")))

    return worked_out_once(parts, spans)


def find_secrets(df: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text", result: str = "secrets") -> DataFrame:
    """``df`` with an array column of spans (``start``, ``rule``, ``end``), in order.

    Positions count characters, the end is exclusive, and ``rule`` is the rule's number. Each
    rule's matches are the leftmost that do not overlap; spans of different rules may. A null
    or empty text has none. Rows that share an id share candidates, which changes no match.
    If a column is named like the result, the result's name gets underscores (it comes last).
    """
    wanted = set().union(*(trigrams(query_of(r.pattern)) for r in rules))
    folder = new_run_dir(df.sparkSession, "secrets")
    # Written first: once the candidates' size is known, few of them reach the texts without moving those.
    candidates(trigram_index(df, wanted, id_column, text_column), rules).write.parquet(f"{folder}/candidates")
    found = df.sparkSession.read.parquet(f"{folder}/candidates")
    mark, here = free_name(df, "rules_here"), free_name(df, "id_here")
    rows = df.join(found.select(F.col("id").alias(here), F.col("rules").alias(mark)),
                   F.col(id_column).eqNullSafe(F.col(here)), "left")
    text, empty = F.coalesce(text_column, F.lit("")), F.array().cast(SPANS)
    spans = [spans_of(text, k, r) if not query_of(r.pattern) else
             F.when(F.array_contains(mark, k), spans_of(text, k, r)).otherwise(empty) for k, r in enumerate(rules)]
    return rows.select(*df.columns, F.array_sort(F.concat(*spans)).alias(free_name(df, result)))


def without_secrets(df: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "<secret>") -> DataFrame:
    """Documents with every found secret replaced by ``mask``, and ``n_chars`` counted anew.

    Overlapping spans are replaced together. No row is dropped; a null text stays null.
    """
    found = find_secrets(df, rules)
    spans = F.col(found.columns[-1])
    clean = F.when(F.size(spans) > 0, replace_spans(F.col("text"), spans, mask)).otherwise(F.col("text"))
    changed = found.withColumn("text", clean).select(df.columns)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in df.columns else changed


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as kind:start:end."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kinds = F.array(*(F.lit(r.kind) for r in RULES))

    def shown(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", kinds[s["rule"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rule"] == k)).cast("long")

    return find_secrets(docs).select(
        "doc_id", *(count(k).alias(f"n_{RULES[k].kind}") for k in range(3)),
        F.sha2(shown(F.filter("secrets", lambda s: s["rule"] < 3)), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"))
