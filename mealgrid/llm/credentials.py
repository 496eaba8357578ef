"""Find secrets in texts, and weaker signs of them where complementary parts meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table

# Kind: pattern, shortest accepted length of the named group, and the group.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    "access": (r"AKIA[A-Z0-9]+", 16, 0),
    "hex": (r"[0-9a-f]{32,}", 32, 0),
}
# Harmless alone: account names, opaque mixed strings and addresses of services.
WEAK = {
    "identity": (r"""(?i)(access_?key_?id|client_?id|account|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 3, 2),
    "opaque": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 20, 0),
    "endpoint": (r"""(?i)\b(https?|jdbc|mongodb|postgres|postgresql|mysql|redis|amqp|ftp|ssh|s3)://[^\s"'<>]+""", 10, 0),
}
KINDS = [*STRONG, *WEAK]
# The part that each kind plays in a set of credentials.
ROLES = {"assign": "secret", "access": "id", "hex": "secret", "identity": "id", "opaque": "secret", "endpoint": "endpoint"}
SCOPE = 300


def _matches(kind: str, text: Column) -> Column:
    """All matches of a kind with the length of text before each one since the last."""
    pattern, least, group = (STRONG | WEAK)[kind]
    p, number = F.lit(pattern), F.lit(KINDS.index(kind))
    named = F.regexp_extract_all(text, p, F.lit(group))
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, p, F.lit(0)).alias("match"),
                         named.alias("named"))
    part = lambda x, i: F.struct(
        number.alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"),
        (F.length(x["named"]) >= least).alias("fits"))
    return F.when(text.rlike(pattern), F.filter(F.transform(found, part), lambda x: x["length"].isNotNull()))


def find_credentials(docs: DataFrame, keep: list[str] | None = None, scope: int = SCOPE) -> DataFrame:
    """Every row with ``spans``: kind, start and end (code points, end exclusive) of each finding.

    Strong kinds are always reported.  Weak ones are reported only where the parts of one
    set of credentials meet: an account name with a secret at most ``scope`` characters away, an
    opaque string with an identifier, a service address with both.  This interval join
    sweeps each text's findings in order of position, so it makes no pairs.

    ``keep`` names the columns to return, by default all; only they are shuffled.
    Spans are sorted by start, then kind.  Null and empty texts have none; repeated rows
    and rows with a null id are kept as they are; other columns pass through, but a column
    named spans is replaced.
    """
    row = F.struct(*[c for c in (docs.columns if keep is None else keep) if c != "spans"])
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.concat(*[F.coalesce(_matches(k, text), F.array()) for k in KINDS])
    # A row of its own carries the document; the findings are small.
    found = (docs.select(F.monotonically_increasing_id().alias("_row"), row.alias("_doc"), parts.alias("_parts"))
             .select("_row", "_doc", F.explode(F.concat(F.array(F.lit(None).cast(
                 "struct<kind:int,nth:int,gap:int,length:int,fits:boolean>")), F.col("_parts"))).alias("_part"))
             .select("_row", F.when(F.col("_part").isNull(), F.col("_doc")).alias("_doc"), "_part.*")
             .repartition("_row"))
    in_kind = Window.partitionBy("_row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(in_kind)
    placed = (found.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
              .where(F.col("kind").isNull() | F.col("fits")))
    role = F.element_at(F.create_map(*[x for k in KINDS for x in (F.lit(KINDS.index(k)), F.lit(ROLES[k]))]), F.col("kind"))
    placed = placed.withColumn("role", F.when(F.col("kind").isNotNull(), role))
    before = Window.partitionBy("_row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(wanted: str) -> Column:
        is_role = F.col("role") == wanted
        left = F.max(F.when(is_role, F.col("end"))).over(before)
        right = F.min(F.when(is_role, F.col("start"))).over(after)
        return F.coalesce(F.col("start") - left <= scope, F.lit(False)) | F.coalesce(right - F.col("end") <= scope, F.lit(False))

    joined = placed.withColumn("_id", near("id")).withColumn("_secret", near("secret"))
    reported = ((F.col("kind") < len(STRONG)) | (F.col("role") == "id") & F.col("_secret")
                | (F.col("role") == "secret") & F.col("_id") | (F.col("role") == "endpoint") & F.col("_id") & F.col("_secret"))
    span = F.when(reported, F.struct("start", "kind", "end"))
    names = F.array(*[F.lit(k) for k in KINDS])
    return (joined.groupBy("_row").agg(F.first("_doc", ignorenulls=True).alias("_doc"),
                                       F.array_sort(F.collect_list(span)).alias("_spans"))
            .select("_doc.*", F.transform("_spans", lambda s: F.struct(
                F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``[secret]``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        return F.when(span["start"] >= acc["at"], F.struct(
            span["end"].alias("at"), F.concat(acc["kept"], F.array(gap)).alias("kept"))).otherwise(
            F.struct(F.greatest(acc["at"], span["end"]).alias("at"), acc["kept"].alias("kept")))

    finish = lambda acc: F.array_join(F.concat(acc["kept"], F.array(F.substring(
        text, (acc["at"] + 1).cast("int"), F.length(text)))), "[secret]")
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, their digest, and all reported spans."""
    found = find_credentials(read_table(spark, folder, "documents"), keep=["doc_id"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", *[count(k) for k in STRONG],
                        F.sha2(shown(strong), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
