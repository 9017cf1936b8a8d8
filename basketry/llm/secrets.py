"""Secret scans over every version of every file, with a ledger of what was scanned before.

Each text is addressed by the hash of its content. The ledger has a row for each text:
the rules it was scanned with, by version, and what they found. A new scan reads only
texts and rule versions that the ledger lacks; findings then go back to all files that
hold the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.tables import path_exists

KEYS = "array<string>"
SPANS = "array<struct<start:long,end:long,rule:string>>"
PIECES = "array<struct<rule:string,gap:long,size:long,counts:boolean>>"
REDACTED = "[secret]"


class Rule(NamedTuple):
    """A kind of secret. A match counts if ``group`` of it has ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"

    def counts(self, match: Column) -> Column:
        """False for null, which stands for no match."""
        return F.coalesce(F.length(F.regexp_extract(match, self.pattern, self.group)) >= self.least, F.lit(False))


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What stands between the lines of a key, also where it is quoted in code.
BREAK = r"""(?:[\s"',;>#]|\+(?=\s)|\\[nrt]?)++"""
#: A private key from its first line to its last. If that is missing, its headers and all lines of base64 belong to it.
PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{BREAK}[A-Za-z-]++:[^\r\n\\]*+)*+(?:{BREAK}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"""(?:{BREAK}[A-Za-z0-9+/=]++(?=[\x20\t"',;]*+(?:[\r\n\\]|\Z)))?+)?+""",
    version=2,
)
#: Private keys, and tokens that code hosts and chat services mark by a prefix.
MORE_RULES = (
    PRIVATE_KEY,
    Rule("host_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def empty(kind: str) -> Column:
    return F.array().cast(kind)


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def cut_at_matches(text: Column, rule: Rule) -> Column:
    """The text before each match and the match; the last element has the rest and no match."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.zip_with(F.split(text, rule.pattern, -1), matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))


def scan_new_texts(files: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The ledger entries of all texts in ``files``, scanned where ``ledger`` lacks them.

    Each text has one row: ``blob_id``, the rule versions it was ``scanned`` with, and its
    secrets as ``spans`` of characters, the end exclusive. Matches of one rule don't overlap.
    Only rules whose version the ledger lacks for a text are run on it; what other
    versions found stays in its entry. A null text counts as empty.
    """
    texts = files.select(blob_id(F.col(text)).alias("blob_id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.groupBy("blob_id").agg(F.first("text").alias("text"))
    if ledger is None:
        known = texts.withColumns({"scanned": empty(KEYS), "spans": empty(SPANS)})
    else:
        known = texts.join(ledger.select("blob_id", "scanned", "spans"), "blob_id", "left")
        known = known.withColumns({"scanned": F.coalesce("scanned", empty(KEYS)), "spans": F.coalesce("spans", empty(SPANS))})

    def pieces(rule: Rule) -> Column:
        found = F.transform(
            cut_at_matches(F.col("text"), rule),
            lambda x: F.struct(
                F.lit(rule.key).alias("rule"),
                F.length(x["gap"]).cast("long").alias("gap"),
                F.length(x["match"]).cast("long").alias("size"),
                rule.counts(x["match"]).alias("counts"),
            ),
        )
        unseen = ~F.array_contains("scanned", rule.key)
        return F.when(unseen & F.col("text").rlike(rule.pattern), found).otherwise(empty(PIECES))

    cut = known.select("blob_id", "scanned", "spans", F.posexplode_outer(F.concat(*map(pieces, rules))).alias("place", "piece"))
    # The gaps and matches of a rule, up to a match and with it, add up to the match's end.
    up_to_here = Window.partitionBy("blob_id", "piece.rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ended = cut.withColumn("end", F.sum(F.col("piece.gap") + F.coalesce("piece.size", F.lit(0))).over(up_to_here))
    span = F.struct((F.col("end") - F.col("piece.size")).alias("start"), "end", "piece.rule")
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    return ended.groupBy("blob_id").agg(
        F.first("scanned").alias("scanned"),
        F.first("spans").alias("spans"),
        F.collect_list(F.when(F.col("piece.counts"), span)).alias("new"),
    ).select(
        "blob_id",
        F.array_union("scanned", keys).alias("scanned"),
        F.concat("spans", "new").alias("spans"),
    )


def update_ledger(files: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Scan what the ledger stored in ``path`` lacks, add it there, and return the ledger.

    A folder that doesn't exist yet is an empty ledger. Entries are only ever added: when a
    text is scanned with new rule versions, its new entry has all that the older one had. So
    a run that stops leaves the ledger as it was, and a run that is repeated adds nothing.
    """
    spark = files.sparkSession
    known = read_ledger(spark, path) if path_exists(spark, path) else None
    unseen = files.select(F.col(text).alias("text"))
    if known is not None:
        complete = known.where(F.size(F.array_except(F.array(*(F.lit(rule.key) for rule in rules)), "scanned")) == 0)
        unseen = unseen.withColumn("blob_id", blob_id(F.col("text"))).join(complete.select("blob_id"), "blob_id", "left_anti")
    scan_new_texts(unseen, known, rules).write.mode("append").parquet(path)
    # A first scan has one entry for each text.
    return spark.read.parquet(path) if known is None else read_ledger(spark, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The latest entry of each text in the ledger stored in ``path``."""
    latest = F.max_by(F.struct("scanned", "spans"), F.size("scanned")).alias("latest")
    return spark.read.parquet(path).groupBy("blob_id").agg(latest).select("blob_id", "latest.*")


def list_spans(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """The rules' spans as ``name:start:end``, by start and then in the rules' order, joined by commas."""
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    own = F.filter(spans, lambda s: F.array_contains(keys, s["rule"]))
    placed = F.transform(own, lambda s: F.struct(s["start"].alias("start"), F.array_position(keys, s["rule"]).cast("int").alias("rule"), s["end"].alias("end")))
    written = F.transform(F.array_sort(placed), lambda s: F.concat_ws(":", F.element_at(names, s["rule"]), s["start"], s["end"]))
    return F.array_join(written, ",")


def redact(files: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in column ``text`` by a mark, one rule after another. Null stays null."""

    def masked(rule: Rule) -> Column:
        def piece(x: Column) -> Column:
            return F.concat(x["gap"], F.when(rule.counts(x["match"]), REDACTED).otherwise(F.coalesce(x["match"], F.lit(""))))

        pieces = F.transform(cut_at_matches(F.col(text), rule), piece)
        return F.when(F.col(text).rlike(rule.pattern), F.array_join(pieces, "")).otherwise(F.col(text))

    # Private keys go first: another rule could mask part of the line that they are known by.
    for rule in sorted(rules, key=lambda rule: rule.name != PRIVATE_KEY.name):
        files = files.withColumn(text, masked(rule))
    return files
