"""Secrets in texts, and credentials that are told by their parts.

Strong findings (assigned secrets, access keys, long hexadecimal strings) count
wherever they stand. Weak ones (account names, random-looking strings, network
addresses) are common in harmless text and count only where a part that completes
them is near, with at most a scope of characters between the two: a secret goes with
an account or an address, and either of these with a secret.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.common import apart, stored

SCOPE = 300
IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Part:
    """A kind of finding: its pattern, what it is a part of, and how long the whole or its first group must be."""

    kind: str
    pattern: str
    role: str
    strong: bool
    group: int = 0
    least: int = 0


PARTS = (
    Part("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         SECRET, True, group=1, least=12),
    Part("access", r"AKIA[A-Z0-9]+", IDENTIFIER, True, least=18),
    Part("hex", r"[0-9a-f]{16,}", SECRET, True),
    Part("account", r"""(?i:user_?name|user|login|account_?id|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
         IDENTIFIER, False),
    Part("random", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{20,}={0,2}",
         SECRET, False),
    Part("address", r"""(?:[a-z]{3,12}://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.]))""",
         ENDPOINT, False),
)


def matches(text: Column, number: int, part: Part) -> Column:
    """All matches of a part in order, each with the length of the gap before it.

    Splitting at the pattern gives the gaps, so the matches' places follow from
    lengths alone. A text without a match is searched once.
    """
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)) if part.group else found
    gaps = F.split(text, part.pattern, -1)
    listed = F.transform(
        F.arrays_zip(found.alias("hit"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), checked.alias("value")),
        lambda m: F.struct(F.lit(number).alias("number"), F.length(m["gap"]).alias("gap"),
                           F.length(m["hit"]).alias("hit"), (F.length(m["value"]) >= part.least).alias("valid")))
    return F.when(text.rlike(part.pattern), listed)


def find_credentials(df: DataFrame, text: str = "text", scope: int = SCOPE, out: str = "spans",
                     keep_text: bool = True) -> DataFrame:
    """Add ``out``: all findings of a text in order (array of kind, start, end, strong, free).

    Places count code points; the end is exclusive. ``free`` is where the part of the
    text that earlier findings leave uncovered begins. Matches of one kind do not
    overlap. A null or empty text has no findings, and repeated rows get equal ones.
    A column that already bears the name ``out`` is replaced. ``keep_text=False``
    leaves the text out of the result and of the stored rows.
    """
    df, text = apart(df, F.col(text).alias("text"), without=[out] if keep_text else [out, text]), "text"
    # One column after another, so that a text is searched for each part only once.
    searched = df.select("given", F.monotonically_increasing_id().alias("_row"),
                         *(matches(F.col(text), i, part).alias(f"_part{i}") for i, part in enumerate(PARTS)))
    rows = stored(searched.select("given", "_row", F.filter(
        F.array(*(F.col(f"_part{i}") for i in range(len(PARTS)))), lambda found: found.isNotNull()).alias("_matches")))

    texts = Window.partitionBy("_row")
    listed = rows.select("_row", F.explode("_matches").alias("found")).select("_row", F.posexplode("found").alias("place", "m"))
    placed = (listed.select("_row", "place", "m.*")
              .withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(
                  texts.partitionBy("_row", "number").orderBy("place")))
              .where("valid").withColumn("start", F.col("end") - F.col("hit")))
    # How far the parts before reach, and where the next one starts; each way is one pass over a text's parts.
    before = texts.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = texts.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = lambda wanted: F.coalesce(
        F.max(F.when(wanted, F.col("end"))).over(before) >= F.col("start") - scope, F.lit(False)) | F.coalesce(
        F.min(F.when(wanted, F.col("start"))).over(after) <= F.col("end") + scope, F.lit(False))
    role = F.element_at(F.array(*(F.lit(p.role) for p in PARTS)), F.col("number") + 1)
    strong = F.element_at(F.array(*(F.lit(p.strong) for p in PARTS)), F.col("number") + 1)
    secret, other = near(role == SECRET), near(role != SECRET)
    earlier = texts.orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    kind = F.element_at(F.array(*(F.lit(p.kind) for p in PARTS)), F.col("number") + 1)
    reported = (placed.withColumn("linked", F.when(role == SECRET, other).otherwise(secret))
                .where(strong | F.col("linked"))
                .withColumn("free", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    spans = reported.groupBy(F.col("_row").alias("_of")).agg(F.sort_array(F.collect_list(
        F.struct("start", "number", "end", "free", kind.alias("kind"), strong.alias("strong")))).alias("_found"))

    listing = F.transform("_found", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["strong"].alias("strong"), s["free"].alias("free")))
    shape = "array<struct<kind:string,start:bigint,end:bigint,strong:boolean,free:bigint>>"
    matched = F.size("_matches") > 0
    # Only texts with a match go through the join.
    some = rows.where(matched).join(spans, F.col("_row") == F.col("_of"), "left")
    return (some.select("given.*", F.coalesce(listing.cast(shape), F.array().cast(shape)).alias(out))
            .unionByName(rows.where(~matched).select("given.*", F.array().cast(shape).alias(out))))


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with every finding replaced by ``mark``."""
    spans = F.filter(spans, lambda s: s["end"] > s["free"])  # without those inside others
    clean = F.transform(spans, lambda s: F.substr(
        text, (s["free"] + 1).cast("int"), F.greatest(s["start"] - s["free"], F.lit(0)).cast("int")))
    rest = F.substr(text, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(clean, mark), F.lit(mark), rest)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
