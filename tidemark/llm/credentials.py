r"""Secret scan with multipart credential linking.

Three kinds of secrets are certain by their form: values assigned to a secret
name, access key ids and long hex runs. Other parts say little alone: an
account name, an endpoint, a random-looking string. They are reported only as
parts of one credential: the starts of all parts are joined within a scope of
``SCOPE`` characters, and a weak part counts when its complement lies in reach
beside it.

=============  =======================================================
weak part      reported when in its scope there is
=============  =======================================================
``client``     a secret: a ``key``, or an assigned value
``key``        an identifier: an access key id or a ``client``
``endpoint``   both an identifier and a secret
=============  =======================================================

All of it runs as SQL expressions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.work import documents, settle

SCOPE = 200

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# For these two, a minimum length in the pattern finds what dropping short
# matches would leave, since a match always takes the whole run.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
CLIENT = r"""\b(?i:client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+"""
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])[A-Za-z0-9+/_-]{32,}+"
ENDPOINT = r"\b(?:https?|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9.:@_-]++"

PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "client": CLIENT, "key": KEY, "endpoint": ENDPOINT}
KINDS = list(PATTERNS)
CERTAIN = KINDS[:3]
IDENTIFIERS = ["access", "client"]
SECRETS = ["assign", "hex", "key"]
LEAST_VALUE = 6


def _matches(kind: str) -> Column:
    """A pattern's matches in ``body``, each with the length of the text since
    the match before it; the text after the last match comes as one without a
    length of its own."""
    pattern = PATTERNS[kind]
    whole = F.regexp_extract_all("body", F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all("body", F.lit(pattern), F.lit(2)) if kind == "assign" else whole
    least = LEAST_VALUE if kind == "assign" else 0
    sized = F.zip_with(whole, value, lambda m, v: F.struct(F.length(m).alias("n"), (F.length(v) >= least).alias("ok")))
    found = F.zip_with(F.split("body", pattern, -1), sized, lambda gap, m: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), m.n.alias("n"), m.ok.alias("ok")))
    return F.when(F.regexp_like("body", F.lit(pattern)), found).otherwise(F.array().cast(
        "array<struct<kind: int, gap: int, n: int, ok: boolean>>"))


def parts(texts: DataFrame) -> DataFrame:
    """``(key, kind, start, stop)`` of every match in ``texts(key, body)``;
    ``key`` stands for the text, so copies are one."""
    rows = texts.select("key", F.posexplode(F.concat(*map(_matches, KINDS))).alias("at", "m")).select(
        "key", "at", "m.*").dropDuplicates(["key", "at"])
    stop = F.sum(F.col("gap") + F.col("n")).over(Window.partitionBy("key", "kind").orderBy("at"))
    return rows.select("key", "kind", "n", "ok", stop.alias("stop")).where("n is not null and ok").select(
        "key", "kind", (F.col("stop") - F.col("n")).alias("start"), "stop")


def _is(kinds: list[str]) -> Column:
    return F.col("kind").isin([KINDS.index(k) for k in kinds])


def linked(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts of ``found(key, kind, start, stop)`` that have their
    complement in scope: a part that starts within ``scope`` characters of them
    and does not overlap them, so none confirms itself.

    The text is cut into cells of ``scope`` characters, and a part is held
    against its own cell and the two beside it. A cell's lists are short, since
    only so many parts fit into its characters.
    """
    cell = F.floor(F.col("start") / scope)
    span = F.struct("start", "stop")
    cells = found.groupBy("key", cell.alias("cell")).agg(
        F.collect_list(F.when(_is(IDENTIFIERS), span)).alias("ids"), F.collect_list(F.when(_is(SECRETS), span)).alias("secrets"))
    weak = found.where(~_is(CERTAIN)).select("*", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))

    def near(others: str) -> Column:
        return F.bool_or(F.exists(others, lambda o: (F.abs(o.start - F.col("start")) <= scope) & (
            (o.stop <= F.col("start")) | (o.start >= F.col("stop")))))

    judged = weak.join(cells, ["key", "cell"]).groupBy("key", "kind", "start", "stop").agg(
        near("ids").alias("id"), near("secrets").alias("secret"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return judged.where(F.when(kind == "client", F.col("secret")).when(kind == "key", F.col("id")).otherwise(
        F.col("id") & F.col("secret"))).select("key", "kind", "start", "stop")


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``, one row per
    row of ``docs(doc_id, text)``.

    ``spans`` lists all secrets as ``kind:start:end``, ordered by start and
    then by kind; ``base_sha256`` is the digest of that list without the
    linked parts. A null text counts as empty and has no spans.
    """
    body = F.coalesce("text", F.lit(""))
    found = settle(parts(docs.select(F.md5(body.cast("binary")).alias("key"), body.alias("body"))), "secret-parts")
    spans = found.where(_is(CERTAIN)).unionByName(linked(found))
    order = F.array_sort(F.collect_list(F.struct("start", "kind", "stop")))

    def listed(some: Column) -> Column:
        return F.concat_ws(",", F.transform(some, lambda x: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), x.kind + 1), x.start, x.stop)))

    by_text = spans.groupBy("key").agg(order.alias("all"), *(
        F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(CERTAIN))).select(
        "key", *(f"n_{k}" for k in CERTAIN), listed(F.col("all")).alias("spans"),
        listed(F.filter("all", lambda x: x.kind < len(CERTAIN))).alias("base"))
    return docs.select("doc_id", F.md5(body.cast("binary")).alias("key")).join(by_text, "key", "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in CERTAIN),
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, linked parts included."""
    return scan(documents(spark, root))
