"""Secret scanning with multipart credential linking, in Spark's own functions only.

Some secrets give themselves away: an assignment to a secret's name, an access identifier, a long run of
hex digits. Others are weak candidates: a bare key of 20 to 128 characters looks like any other token, and is
a secret only beside the parts it works with. So weak keys are joined with the identifiers and
endpoints within ``REACH`` characters, and reported only when an identifier is there.

The join is one ordered pass over the parts of each text, so a text full of parts costs no more than
sorting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between a key and the identifier or endpoint that it belongs to.
REACH = 300

#: Spans that are reported on their own, in the order in which they are listed: pattern, the group that holds
#: the value, and its least length.
BASE = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: A key has a digit and a capital. Unless it has exactly 40 characters, it must look more random, so that names in code
#: don't count: small letters too, and digits in two places. What follows "://" is an address.
_KEY = (r"(?<![A-Za-z0-9+/_.-])(?!(?<=:)//)(?=[A-Za-z+/_-]{0,127}[0-9])(?=[a-z0-9+/_-]{0,127}[A-Z])"
        r"(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_-])"
        r"|(?=[A-Z0-9+/_-]{0,127}[a-z])[A-Za-z+/_-]{0,127}[0-9]{1,127}[A-Za-z+/_-]{1,127}[0-9])"
        r"[A-Za-z0-9+/_-]{20,128}+(?!\.?[A-Za-z0-9+/_-])")
#: Parts that mean something only together.
PARTS = {
    "key": (_KEY, 0, 20),
    "identifier": (r"""(?i:client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3),
    "endpoint": (r"[a-z][a-z0-9+]{1,9}://[A-Za-z0-9._:/-]+", 0, 8),
}
#: Quick tests that leave out most texts and no text with a span.
_HINTS = {"hex": "[0-9a-f]{24}", "access": "AKIA[A-Z0-9]{16}", "key": "[A-Za-z0-9+/_-]{20}"}

SPAN = "kind", "start", "end"


def text_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even where ids are missing or repeat; equal rows have equal spans anyway."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def matches(docs: DataFrame, kinds: dict[str, tuple[str, int, int]], id_col: str, text_col: str) -> DataFrame:
    """``key``, ``kind``, ``start`` and ``end`` of every match, counted in characters, ``end`` exclusive.

    Positions are running sums of the lengths of matches and of the text between them.
    """
    text = F.col(text_col)
    tests = {kind: text.rlike(_HINTS.get(kind, pattern)) for kind, (pattern, _, _) in kinds.items()}
    any_test = F.lit(False)
    for test in tests.values():
        any_test = any_test | test
    found = F.array(*[
        F.when(tests[kind], F.struct(
            F.lit(kind).alias("kind"), F.lit(least).alias("least"),
            F.arrays_zip(
                F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("whole"),
                F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
            ).alias("hits")))
        for kind, (pattern, group, least) in kinds.items()])
    each = (docs.where(any_test).select(text_key(id_col, text_col).alias("key"), F.explode(found).alias("found"))
            .where("found is not null")
            .select("key", "found.kind", "found.least", F.posexplode("found.hits").alias("nth", "hit"))
            .where("hit.whole is not null").distinct())
    end = F.sum(F.col("hit.gap") + F.col("hit.whole")).over(Window.partitionBy("key", "kind").orderBy("nth"))
    return (each.withColumn("end", end).where("hit.value >= least")
            .select("key", "kind", (F.col("end") - F.col("hit.whole")).alias("start"), "end"))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """``key`` (see ``text_key``), ``kind``, ``start``, ``end``, ``identifier`` and ``endpoint`` of every secret.

    ``kind`` is one of ``BASE``, or ``key`` for a weak candidate with an identifier within ``reach``
    characters. ``identifier`` and ``endpoint`` are the nearest spans of that kind before the secret, or
    else after it, within reach. NULL and empty texts have no spans.
    """
    parts = matches(docs, BASE | PARTS, id_col, text_col)
    span = F.struct("start", "end")
    place = Window.partitionBy("key").orderBy("start")

    def nearest(*kinds: str) -> Column:
        part = F.when(F.col("kind").isin(*kinds), span)
        return F.coalesce(F.last(part, True).over(place.rangeBetween(-reach, 0)),
                          F.first(part, True).over(place.rangeBetween(0, reach)))

    return (parts.withColumn("identifier", nearest("access", "identifier"))
            .withColumn("endpoint", nearest("endpoint"))
            .where(F.col("kind").isin(*BASE) | (F.col("kind") == "key") & F.col("identifier").isNotNull()))


def _spans_by_text(spans: DataFrame) -> DataFrame:
    """The spans of each text in one array, by start and then in the order of ``BASE``."""
    order = F.array_position(F.lit([*BASE, "key"]), F.col("kind")).alias("order")
    return spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", order, "end", "kind"))).alias("spans"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``order``, ``end``, ``kind``; empty if there are none) for every row."""
    found = _spans_by_text(secret_spans(docs, id_col, text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(id_col, text_col).alias("own"))
    nothing = F.array().cast(found.schema["spans"].dataType)
    return rows.join(found, rows["own"].eqNullSafe(found["key"]), "left").select(
        "doc_id", F.coalesce("spans", nothing).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "<secret>", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; all rows and columns stay.

    Spans that overlap are replaced together.
    """
    before = F.max("end").over(Window.partitionBy("key").orderBy("start", "end")
                               .rowsBetween(Window.unboundedPreceding, -1))
    # A gap opens where a span starts after all earlier ones have ended.
    gaps = (secret_spans(docs, id_col, text_col).withColumn("from", F.coalesce(before, F.lit(0)))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.when(
                (F.col("start") > F.col("from")) | (F.col("from") == 0), F.struct("from", F.col("start").alias("to"))))
            ).alias("gaps"), F.max("end").alias("last")))
    text, columns = F.col(text_col), docs.columns
    kept = F.transform("gaps", lambda g: F.substr(text, (g["from"] + 1).cast("int"), (g["to"] - g["from"]).cast("int")))
    rest = F.substr(text, (F.col("last") + 1).cast("int"))
    clean = F.concat(F.array_join(kept, mark), F.lit(mark), rest)
    own = F.struct(*[F.col(c) for c in columns]).alias("row")
    keyed = docs.select(own, text_key(id_col, text_col).alias("own"))
    joined = keyed.join(gaps, keyed["own"].eqNullSafe(gaps["key"]), "left").select("row.*", "gaps", "last")
    return joined.select(*[
        F.when(F.col("gaps").isNull(), text).otherwise(clean).alias(c) if c == text_col else c for c in columns])
